"""Plan checks: no Python UDFs, no cartesian or nested-loop joins, scans pruned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators.sequences import session_steps
from shoplens.plans import queries as q
from tests.conftest import sf_dir

BATCH_QUERIES = [
    "action_kind_classify", "category_action_explode", "user_cohort",
    
    "city_click_enrich", "area_product_clicks", "area_product_city_share",
    "area_top_products", "product_click_ranking", "session_next_page", "page_jumps", "page_views",
    "session_page_paths", "frequent_page_trigrams", "page_conversion", "ads_log_decode",
    "ad_stream_rejects", "blacklist_stream_filter", "ad_click_blacklist", "blacklist_state_table",
    "accepted_ad_clicks", "daily_city_ad_clicks", "user_day_ad_click_counts", "daily_area_ad_clicks",
    "daily_area_top_ads", "daily_area_top_ads_json", "ad_city_share", "hourly_ad_clicks_by_area",
    "ad_minute_clicks", "ad_trend_panes", "sliding_hour_ad_clicks", "cross_day_clicks",
    "session_summary", "user_daily_activity", "late_loaded_actions", "search_keyword_counts",
    "visit_action_quality_report", "banned_user_activity",
     "daily_city_ad_clicks_watermarked",
    "approx_daily_ad_unique_users", "approx_category_unique_users", "approx_session_length_quantiles",
    "approx_area_heavy_products", "approx_ad_click_blacklist",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_is_jvm_side_and_equi_joined(spark, name):
    text = plan_text(getattr(q, name)(spark, sf_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plans {word}"


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(q.page_views(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<page_id:bigint,action_seq:bigint>" in text


def test_top_k_is_limited_per_group_before_the_shuffle(spark):
    text = plan_text(q.ad_click_blacklist(spark, sf_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_sessions_of_tasks_are_ordered_from_actions_dealt_out_once(spark):
    rows = [(i, "a" if i % 3 else "b", i, f"2026-05-01 {10 + i // 4}:{i:02}:00") for i in range(12)]
    actions = spark.createDataFrame(rows, "action_seq long, session_id string, page_id long, action_time string")
    tasks = spark.createDataFrame([(1, 0), (2, 5)], "task_id long, first long")
    copies = lambda df: df.join(F.broadcast(tasks), F.col("action_seq") >= F.col("first")).drop("first")
    found = session_steps(actions, ["task_id"], copies)
    expected = session_steps(copies(actions), ["task_id"])
    key = lambda df: sorted(map(str, df.select(*sorted(expected.columns)).collect()))
    assert key(found) == key(expected) and found.count() == 19
