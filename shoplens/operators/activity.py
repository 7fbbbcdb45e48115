"""Session, user and data-quality summaries of the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import action_kind, has_bad_token, known_id
from shoplens.functions.timecols import parse_utc_seconds, utc_day
from shoplens.operators.actions import KIND_COLUMNS, DUCK_KIND, distinct_actions
from shoplens.operators.joins import checked_join

# Leading or trailing white space, including Unicode separators.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _kind_counts(kind):
    return [F.count_if(kind == k).alias(name) for k, name in
            (("click", "clicks"), ("order", "orders"), ("pay", "pays"), ("search", "searches"))]


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: user, first/last time, duration and counts by kind.

    Times are compared as ``yyyy-MM-dd HH:mm:ss`` text (which sorts like time)
    and parsed as UTC only after aggregation.  Partial aggregation keeps the
    crawler's huge session from landing whole in one task.
    """
    rows = distinct_actions(actions, ["session_id", "user_id", "action_time", "page_id", *KIND_COLUMNS])
    kind = action_kind()
    agg = rows.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("_first"), F.max("action_time").alias("_last"),
        F.count(F.lit(1)).alias("actions"), *_kind_counts(kind),
        F.countDistinct("page_id").alias("pages"))
    first, last = parse_utc_seconds("_first"), parse_utc_seconds("_last")
    return agg.select(
        "session_id", "user_id", first.alias("first_time"), last.alias("last_time"),
        (F.unix_seconds(last) - F.unix_seconds(first)).alias("duration_s"),
        "actions", "clicks", "orders", "pays", "searches", "pages")


def user_daily_activity(actions: DataFrame) -> DataFrame:
    """Per user and load day: actions, sessions and counts by kind."""
    rows = distinct_actions(actions, ["user_id", "date", "session_id", *KIND_COLUMNS])
    return rows.groupBy("user_id", F.col("date").try_cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("actions"), F.countDistinct("session_id").alias("sessions"),
        *_kind_counts(action_kind()))


def _action_day():
    return F.substring("action_time", 1, 10).try_cast("date")


def late_loaded_actions(actions: DataFrame) -> DataFrame:
    """Actions per (load day, action day) where the two differ."""
    rows = distinct_actions(actions, ["date", "action_time"])
    return (rows.select(F.col("date").try_cast("date").alias("load_day"), _action_day().alias("action_day"))
            .where(F.col("load_day") != F.col("action_day"))
            .groupBy("load_day", "action_day").agg(F.count(F.lit(1)).alias("actions")))


def search_keyword_counts(actions: DataFrame) -> DataFrame:
    """Searches and searching sessions per (load day, normalised keyword)."""
    rows = distinct_actions(actions, ["date", "session_id", *KIND_COLUMNS])
    keyword = F.lower(F.regexp_replace("search_keyword", EDGE_SPACE, ""))
    searches = (rows.where(action_kind() == "search")
                .select(F.col("date").try_cast("date").alias("date"), keyword.alias("keyword"), "session_id")
                .where(F.col("keyword") != ""))
    return searches.groupBy("date", "keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.countDistinct("session_id").alias("sessions"))


def user_retention(typed: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many act on each later day."""
    days = typed.select("user_id", utc_day("action_time").alias("day")).distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    active = (days.join(first, "user_id").groupBy("first_day", F.date_diff("day", "first_day").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    cohorts = active.where("days_after = 0").select("first_day", F.col("active_users").alias("cohort_users"))
    return active.join(cohorts, "first_day").select("first_day", "days_after", "cohort_users", "active_users",
                                                    (F.col("active_users") / F.col("cohort_users")).alias("retention"))


QUALITY_CHECKS = ("exact_copy", "unknown_user", "unknown_city", "unknown_product",
                  "null_click_id", "bad_list_token", "late_load")


def visit_action_quality_report(actions: DataFrame, users: DataFrame, cities: DataFrame,
                                products: DataFrame) -> DataFrame:
    """Offending-row counts per data-quality check, every check present.

    One pass over the distinct actions computes all flags but that of unknown
    products; users and cities are looked up by left joins on distinct keys (the
    city dimension broadcast after a size check, the growing user dimension left
    to the planner).
    """
    lists = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]
    rows = distinct_actions(actions, ["user_id", "city_id", "click_category_id", "date", "action_time", *lists])
    rows = rows.join(users.select("user_id").distinct().withColumn("_u", F.lit(True)), "user_id", "left")
    rows = checked_join(rows, cities.select("city_id").distinct().withColumn("_c", F.lit(True)),
                        "city_id", "left")
    # Clicks are counted per product first: most actions share one empty product id, and a few products most clicks.
    clicked = (distinct_actions(actions, ["click_product_id"]).where(known_id("click_product_id"))
               .groupBy("click_product_id").agg(F.count(F.lit(1)).alias("n")))
    unknown_clicks = (clicked.join(products, clicked["click_product_id"] == products["product_id"], "left_anti")
                      .agg(F.coalesce(F.sum("n"), F.lit(0))).scalar())
    bad_list = F.lit(False)
    for c in lists:
        bad_list = bad_list | F.coalesce(has_bad_token(c), F.lit(False))
    late = F.coalesce(F.col("date").try_cast("date") != _action_day(), F.lit(False))
    raw_rows = actions.agg(F.count(F.lit(1))).scalar()
    sums = rows.agg(
        (raw_rows - F.count(F.lit(1))).alias("exact_copy"),
        F.count_if(F.col("_u").isNull()).alias("unknown_user"),
        F.count_if(F.col("_c").isNull()).alias("unknown_city"),
        unknown_clicks.alias("unknown_product"),
        F.count_if(F.col("click_category_id").isNull()).alias("null_click_id"),
        F.count_if(bad_list).alias("bad_list_token"),
        F.count_if(late).alias("late_load"))
    pairs = ", ".join(f"'{c}', {c}" for c in QUALITY_CHECKS)
    return sums.selectExpr(f"stack({len(QUALITY_CHECKS)}, {pairs}) AS (check, rows)") \
        .select("check", F.col("rows").cast("bigint"))


def banned_user_activity(ban_state: DataFrame, actions: DataFrame) -> DataFrame:
    """Shopping activity of every banned user; zeros when they have none.

    Actions are first cut to banned users by a semi-join (the ban set is small
    next to the log), then aggregated per user.
    """
    banned = ban_state.select("userid", "source")
    rows = distinct_actions(actions, ["user_id", "session_id", *KIND_COLUMNS])
    rows = rows.join(banned.select(F.col("userid").alias("user_id")), "user_id", "left_semi")
    kind = action_kind()
    stats = rows.groupBy(F.col("user_id").alias("userid")).agg(
        F.count(F.lit(1)).alias("actions"), F.countDistinct("session_id").alias("sessions"),
        F.count_if(kind == "order").alias("orders"), F.count_if(kind == "pay").alias("pays"))
    out = banned.join(stats, "userid", "left")
    return out.select("userid", "source", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                            for c in ("actions", "sessions", "orders", "pays")])


# ---- DuckDB statements of the same results -------------------------------------------

_DA = "(SELECT DISTINCT * FROM user_visit_action)"

SESSION_SUMMARY_SQL = f"""SELECT session_id, min(user_id) AS user_id,
  CAST(strptime(min(action_time), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS first_time,
  CAST(strptime(max(action_time), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS last_time,
  CAST(epoch(strptime(max(action_time), '%Y-%m-%d %H:%M:%S'))
       - epoch(strptime(min(action_time), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS duration_s,
  CAST(count(*) AS BIGINT) AS actions,
  CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS orders,
  CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pays,
  CAST(count(*) FILTER (WHERE kind = 'search') AS BIGINT) AS searches,
  CAST(count(DISTINCT page_id) AS BIGINT) AS pages
FROM (SELECT *, {DUCK_KIND} AS kind FROM {_DA} a) k GROUP BY session_id"""

USER_DAILY_ACTIVITY_SQL = f"""SELECT user_id, TRY_CAST(date AS DATE) AS date, CAST(count(*) AS BIGINT) AS actions,
  CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS orders,
  CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pays,
  CAST(count(*) FILTER (WHERE kind = 'search') AS BIGINT) AS searches
FROM (SELECT *, {DUCK_KIND} AS kind FROM {_DA} a) k GROUP BY 1, 2"""

LATE_LOADED_ACTIONS_SQL = f"""SELECT TRY_CAST(date AS DATE) AS load_day, TRY_CAST(substr(action_time, 1, 10) AS DATE) AS action_day,
  CAST(count(*) AS BIGINT) AS actions
FROM {_DA} a WHERE TRY_CAST(date AS DATE) <> TRY_CAST(substr(action_time, 1, 10) AS DATE) GROUP BY 1, 2"""

SEARCH_KEYWORD_COUNTS_SQL = f"""SELECT date, keyword, CAST(count(*) AS BIGINT) AS searches,
  CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM (SELECT TRY_CAST(date AS DATE) AS date, session_id,
             lower(regexp_replace(search_keyword, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS keyword
      FROM (SELECT *, {DUCK_KIND} AS kind FROM {_DA} a) k WHERE kind = 'search') s
WHERE keyword <> '' GROUP BY 1, 2"""


def _duck_bad(col: str) -> str:
    return (f"coalesce(len(list_filter(string_split({col}, ','), "
            f"lambda t: NOT regexp_full_match(trim(t), '-?[0-9]+'))) > 0, FALSE)")


VISIT_ACTION_QUALITY_REPORT_SQL = f"""WITH d AS {_DA},
s AS (SELECT
  (SELECT count(*) FROM user_visit_action) - count(*) AS exact_copy,
  count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
  count(*) FILTER (WHERE city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city,
  count(*) FILTER (WHERE click_product_id IS NOT NULL AND click_product_id <> -1
                   AND click_product_id NOT IN (SELECT product_id FROM product_info)) AS unknown_product,
  count(*) FILTER (WHERE click_category_id IS NULL) AS null_click_id,
  count(*) FILTER (WHERE {_duck_bad('order_category_ids')} OR {_duck_bad('order_product_ids')}
                   OR {_duck_bad('pay_category_ids')} OR {_duck_bad('pay_product_ids')}) AS bad_list_token,
  count(*) FILTER (WHERE coalesce(TRY_CAST(date AS DATE) <> TRY_CAST(substr(action_time, 1, 10) AS DATE), FALSE))
    AS late_load
  FROM d)
SELECT c AS check, CAST(v AS BIGINT) AS rows FROM s
UNPIVOT (v FOR c IN ({', '.join(QUALITY_CHECKS)}))"""


USER_RETENTION_SQL = f"""WITH days AS (SELECT DISTINCT user_id, TRY_CAST(action_time AS TIMESTAMP)::DATE AS day FROM {_DA} a
  WHERE TRY_CAST(date AS DATE) IS NOT NULL AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY 1, 2, 3"""
