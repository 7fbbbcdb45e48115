"""Runnable reports: each takes a session and the folder holding the tables.

These read the raw tables with ``shoplens.sources.tables`` and hand them to
the operators, with the report defaults (open cohort, top 10 / top 3, a ban
threshold of 100).  Reports on a cohort take ``start_date``, ``end_date``,
``start_age`` and ``end_age``, both ends included; reports on accepted ad clicks
take ``ban_threshold``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import actions as act
from shoplens.operators import (activity, ads, areas, audience, buying, cohort, graph, influence,
                                sequences, sketches, topic_audit, visits)
from shoplens.plans import offline, warehouse
from shoplens.session import work_dir
from shoplens.sources import tables


# ---- action log -----------------------------------------------------------------

def action_kind_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct action with its kind: click, order, pay, search or none."""
    return act.classify_actions(tables.actions(spark, base_dir))


def category_action_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per category an action touches, with the kind of touch."""
    return act.category_action_explode(tables.actions(spark, base_dir))


def user_cohort(spark: SparkSession, base_dir: str, start_date=None, end_date=None,
                start_age=None, end_age=None) -> DataFrame:
    """The actions of the open cohort: every action of a user with a profile row."""
    return cohort.user_cohort(
        tables.actions(spark, base_dir), tables.users(spark, base_dir),
        start_date=start_date, end_date=end_date, start_age=start_age, end_age=end_age)


# ---- category reports -----------------------------------------------------------


# ---- area and product reports ---------------------------------------------------

def city_click_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product clicks with their city name and area."""
    return areas.city_click_enrich(tables.actions(spark, base_dir), tables.cities(spark, base_dir))


def area_product_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product clicks per area and product."""
    return areas.area_product_clicks(tables.actions(spark, base_dir), tables.cities(spark, base_dir))


def area_product_city_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every area and product with its top-two city share text."""
    return areas.area_product_city_share(tables.actions(spark, base_dir),
                                         tables.cities(spark, base_dir))


def area_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area's three most clicked products with their city share."""
    return areas.area_top_products(tables.actions(spark, base_dir), tables.cities(spark, base_dir),
                                   tables.products(spark, base_dir))


def product_click_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most clicked products with name and seller label."""
    return areas.product_click_ranking(tables.actions(spark, base_dir),
                                       tables.products(spark, base_dir))


# ---- session order and page flows ----------------------------------------------

def session_next_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every action's step in its session and the page and action after it."""
    return sequences.session_next_page(tables.actions(spark, base_dir))


def page_jumps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every page-to-next-page transition within sessions."""
    return sequences.page_jumps(tables.actions(spark, base_dir))


def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions per page, of any kind."""
    return sequences.page_views(tables.actions(spark, base_dir))


def session_page_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each session's full ordered page path."""
    return sequences.session_page_paths(tables.actions(spark, base_dir))


def frequent_page_trigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-page paths followed in at least ten sessions."""
    return sequences.frequent_page_trigrams(tables.actions(spark, base_dir))


def page_conversion(spark: SparkSession, base_dir: str, page_flow=sequences.DEFAULT_FLOW, start_date=None,
                    end_date=None, start_age=None, end_age=None) -> DataFrame:
    """Single-hop conversion of each step of a page flow, by default pages 1 to 7."""
    return sequences.page_conversion(
        tables.actions(spark, base_dir), tables.users(spark, base_dir), flow=page_flow,
        start_date=start_date, end_date=end_date, start_age=start_age, end_age=end_age)


# ---- ad clicks ------------------------------------------------------------------

def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ads.decode_clicks(tables.ads_log(spark, base_dir))


def _accepted(spark: SparkSession, base_dir: str, ban_threshold: int = ads.BAN_THRESHOLD) -> DataFrame:
    return ads.accepted_clicks(_clicks(spark, base_dir), tables.ad_blacklist(spark, base_dir), ban_threshold)


def _city_totals(spark: SparkSession, base_dir: str, ban_threshold: int = ads.BAN_THRESHOLD) -> DataFrame:
    return ads.daily_city_ad_clicks(_accepted(spark, base_dir, ban_threshold))


def ads_log_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ad clicks, one per valid delivered record."""
    return _clicks(spark, base_dir)


def ad_stream_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed ad records with the reason they were rejected."""
    return ads.reject_records(tables.ads_log(spark, base_dir))


def blacklist_stream_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded clicks of users not on the seed ban list."""
    return ads.drop_listed_users(_clicks(spark, base_dir), tables.ad_blacklist(spark, base_dir))


def ad_click_blacklist(spark: SparkSession, base_dir: str,
                       ban_threshold: int = ads.BAN_THRESHOLD) -> DataFrame:
    """Users the click stream bans at 100 clicks on one ad in one day."""
    return ads.detect_bans(_clicks(spark, base_dir), tables.ad_blacklist(spark, base_dir), ban_threshold)


def blacklist_state_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ban set: seed users and users the stream bans."""
    seed = tables.ad_blacklist(spark, base_dir)
    return ads.blacklist_state(seed, ads.detect_bans(_clicks(spark, base_dir), seed))


def accepted_ad_clicks(spark: SparkSession, base_dir: str,
                       ban_threshold: int = ads.BAN_THRESHOLD) -> DataFrame:
    """Clicks that pass the seed list and the stream's own bans."""
    return _accepted(spark, base_dir, ban_threshold)


def daily_city_ad_clicks(spark: SparkSession, base_dir: str,
                         ban_threshold: int = ads.BAN_THRESHOLD) -> DataFrame:
    """Accepted clicks per day, area, city and ad."""
    return _city_totals(spark, base_dir, ban_threshold)


def user_day_ad_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted clicks per user, day and ad (the ban counters)."""
    return ads.user_day_ad_click_counts(_accepted(spark, base_dir))


def daily_area_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted clicks per day, area and ad, summed over cities."""
    return ads.daily_area_ad_clicks(_city_totals(spark, base_dir))


def daily_area_top_ads(spark: SparkSession, base_dir: str,
                       ban_threshold: int = ads.BAN_THRESHOLD) -> DataFrame:
    """The three most clicked ads per day and area."""
    return ads.daily_area_top_ads(_city_totals(spark, base_dir, ban_threshold))


def daily_area_top_ads_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top three ads per day and area as ordered JSON text."""
    return ads.top_ads_json(ads.daily_area_top_ads(_city_totals(spark, base_dir)))


def ad_city_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day, area and ad with its top-two city share text."""
    return ads.ad_city_share(_city_totals(spark, base_dir))


def hourly_ad_clicks_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted clicks per event hour, area and ad."""
    return ads.hourly_ad_clicks_by_area(_accepted(spark, base_dir))


def ad_minute_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted clicks per ad and event minute."""
    return ads.ad_minute_clicks(_accepted(spark, base_dir))


def last_hour_ad_trend(spark: SparkSession, base_dir: str,
                       ban_threshold: int = ads.BAN_THRESHOLD, trend_end=None) -> DataFrame:
    """Accepted clicks per ad and minute in the hour before the newest pane's end."""
    return ads.last_hour_ad_trend(_accepted(spark, base_dir, ban_threshold), end=trend_end)


def ad_minute_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ad's last-hour minute counts as one ordered series."""
    return ads.minute_series(ads.last_hour_ad_trend(_accepted(spark, base_dir)))


def ad_trend_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ad's last-hour trend as ordered JSON text keyed by HH:mm."""
    return ads.trend_json(ads.minute_series(ads.last_hour_ad_trend(_accepted(spark, base_dir))))


def ad_trend_panes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted clicks per ad in 20-second panes."""
    return ads.ad_trend_panes(_accepted(spark, base_dir))


def sliding_hour_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted clicks per ad in every 60-minute window sliding by 20 seconds."""
    return ads.sliding_window_clicks(ads.ad_trend_panes(_accepted(spark, base_dir)))


def daily_city_ad_clicks_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals with a 10 minute lateness limit behind event-time progress."""
    return ads.watermarked_city_totals(_accepted(spark, base_dir), 10 * 60_000)


def cross_day_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid clicks per event day and arrival day."""
    return ads.cross_day_clicks(_clicks(spark, base_dir))


# ---- sessions, users and data quality -------------------------------------------

def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per session: user, time span and counts by kind."""
    return activity.session_summary(tables.actions(spark, base_dir))


def user_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and load day: actions, sessions and counts by kind."""
    return activity.user_daily_activity(tables.actions(spark, base_dir))


def late_loaded_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions loaded under a day other than the day they happened."""
    return activity.late_loaded_actions(tables.actions(spark, base_dir))


def search_keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches and sessions per load day and normalised keyword."""
    return activity.search_keyword_counts(tables.actions(spark, base_dir))


def visit_action_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offending-row counts for each data-quality check."""
    return activity.visit_action_quality_report(
        tables.actions(spark, base_dir), tables.users(spark, base_dir),
        tables.cities(spark, base_dir), tables.products(spark, base_dir))


def banned_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shopping activity of every banned user."""
    return activity.banned_user_activity(blacklist_state_table(spark, base_dir),
                                         tables.actions(spark, base_dir))


# ---- parameterised offline reports -----------------------------------------------


def offline_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every report condition, writing result tables under the work folder."""
    out_dir = work_dir(spark, "offline_reports")
    return offline.run_offline_reports(tables.actions(spark, base_dir), tables.users(spark, base_dir),
                                       tables.report_conditions(spark, base_dir), out_dir)


def area_top_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the area result table with the current top products and read it back."""
    table_dir = work_dir(spark, "area_click_top")
    offline.replace_table(area_top_products(spark, base_dir), table_dir)
    return offline.read_current(spark, table_dir)


def visit_action_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the typed, de-duplicated action table (by day) and read it back."""
    root = work_dir(spark, "warehouse")
    return warehouse.load_actions(tables.actions(spark, base_dir), f"{root}/user_visit_action",
                                  f"{root}/user_visit_action_quarantine")


def dimension_table_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the managed dimension tables; rows written per table."""
    sources = {name: tables.read_table(spark, base_dir, name)
               for name in ("user_info", "city_info", "product_info")}
    return warehouse.refresh_dimensions(sources, work_dir(spark, "warehouse"))


# ---- approximate statistics ------------------------------------------------------

def approx_daily_ad_unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per day and ad (HLL sketches)."""
    return sketches.approx_daily_ad_unique_users(_accepted(spark, base_dir))


def approx_category_unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per clicked category (HLL sketches)."""
    return sketches.approx_category_unique_users(tables.actions(spark, base_dir))


def approx_session_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, session count and approximate p50/p90/p99 session length."""
    return sketches.approx_session_length_quantiles(tables.actions(spark, base_dir))


def approx_area_heavy_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with at least 1% of their area's product clicks."""
    return sketches.area_heavy_products(city_click_enrich(spark, base_dir))


def approx_ad_click_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ban candidates from count-min counters: never misses a ban."""
    return sketches.count_min_bans(_clicks(spark, base_dir), tables.ad_blacklist(spark, base_dir))


# ---- page graph -------------------------------------------------------------------

def page_jump_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted PageRank of pages over observed jumps."""
    return graph.pagerank(page_jumps(spark, base_dir))


def page_reachability_hops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fewest jumps from page 1 to every reachable page."""
    return graph.reachability_hops(page_jumps(spark, base_dir), start=1)


# ---- learned analyses -------------------------------------------------------------


# ---- further page and category reports ------------------------------------------

def page_exit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: views, session exits and the exit rate."""
    return sequences.page_exit_rates(tables.actions(spark, base_dir))


def daily_page_exit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load day and page: views, session exits and the exit rate."""
    return sequences.daily_page_exit_rates(tables.actions(spark, base_dir))


# ---- what leads to purchases ------------------------------------------------------

def ad_purchase_attribution(spark: SparkSession, base_dir: str, ban_threshold: int = ads.BAN_THRESHOLD) -> DataFrame:
    """Each ad's clicks, and the purchases and buyers that clicked it last."""
    typed = warehouse.typed_view(tables.actions(spark, base_dir), "user_id", "action_time", "kind")
    return buying.ad_purchase_attribution(typed, _accepted(spark, base_dir, ban_threshold))


def search_keyword_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per keyword, the searches that led to a click, order or payment before the next search."""
    return buying.search_keyword_outcomes(warehouse.typed_view(
        tables.actions(spark, base_dir), "session_id", "action_seq", "action_time", "kind", "search_keyword"))


def unpaid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered products that their buyer never paid for afterwards."""
    return buying.unpaid_orders(warehouse.typed_view(
        tables.actions(spark, base_dir), "action_seq", "user_id", "action_time", "kind", "order_product_ids", "pay_product_ids"))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products in one payment, with their lift."""
    return buying.products_bought_together(warehouse.typed_view(tables.actions(spark, base_dir), "kind", "pay_product_ids"))


def user_repeat_purchase_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profession, quantiles of the days between a user's paying sessions."""
    typed = warehouse.typed_view(tables.actions(spark, base_dir), "user_id", "session_id", "action_time", "kind")
    return buying.user_repeat_purchase_gap(typed, tables.users(spark, base_dir))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many come back on each later day."""
    return activity.user_retention(warehouse.typed_view(tables.actions(spark, base_dir), "user_id", "action_time"))


def ban_threshold_review(spark: SparkSession, base_dir: str, thresholds=(10, 20, 50, 100, 200)) -> DataFrame:
    """What each candidate ban threshold would do to users and clicks."""
    return ads.ban_threshold_review(_clicks(spark, base_dir), tables.ad_blacklist(spark, base_dir), thresholds)


def ad_reach_growth(spark: SparkSession, base_dir: str, ban_threshold: int = ads.BAN_THRESHOLD) -> DataFrame:
    """Per ad and day, the users it reached so far and how many of them were new."""
    return ads.ad_reach_growth(_accepted(spark, base_dir, ban_threshold))


def ad_topic_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition, its lost, redelivered, re-sent and malformed records."""
    return topic_audit.topic_audit(tables.ads_log(spark, base_dir))


# ---- visits and audiences ---------------------------------------------------------

def user_visits(spark: SparkSession, base_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Each user's visits, which end after ``idle_minutes`` without an action."""
    return visits.user_visits(warehouse.typed_view(
        tables.actions(spark, base_dir), "user_id", "session_id", "page_id", "action_time", "action_seq", "kind"), idle_minutes)


def page_sale_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the chance that a session ends in a sale would be without each page."""
    return influence.page_sale_influence(warehouse.typed_view(
        tables.actions(spark, base_dir), "session_id", "page_id", "action_time", "action_seq", "kind"))


def audience_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category activity for every mix of area, profession and gender, with all subtotals."""
    return audience.audience_cube(tables.actions(spark, base_dir), tables.users(spark, base_dir), tables.cities(spark, base_dir))


def user_profile_table(spark: SparkSession, base_dir: str, ban_threshold: int = ads.BAN_THRESHOLD) -> DataFrame:
    """Replace the table of user profiles with the current ones and read it back."""
    typed = warehouse.typed_view(tables.actions(spark, base_dir), "user_id", "session_id", "action_time", "kind", "click_category_id")
    clicks, seed = _clicks(spark, base_dir), tables.ad_blacklist(spark, base_dir)
    state = ads.blacklist_state(seed, ads.detect_bans(clicks, seed, ban_threshold))
    table_dir = work_dir(spark, "warehouse", "user_profile")
    offline.replace_table(audience.user_profiles(typed, tables.users(spark, base_dir), clicks,
                                                 ads.accepted_clicks(clicks, seed, ban_threshold), state), table_dir)
    return offline.read_current(spark, table_dir)
