"""Who does what: category activity by audience, and one profile per user."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.actions import DUCK_CATEGORY_TOUCHES, DUCK_KIND, KIND_COLUMNS, category_touches, distinct_actions
from shoplens.operators.ads import duck_ads_with
from shoplens.operators.joins import checked_join

TRAITS = {"age": "int", "professional": "string", "gender": "string"}


def audience_cube(actions: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """Per category and mix of area, profession and gender: counts by kind, and users.

    A mix holds one value of each, or all values together (null, with its flag
    true).  Touches are first summed per category, user and city, and traits are
    joined to those sums.  After that every user is one row of a mix, so users
    are counted without keeping sets of them.  Only areas can differ within a
    user; the rows for all areas together are summed per user once more.
    """
    touches = category_touches(distinct_actions(actions, ["user_id", "city_id", *KIND_COLUMNS]), keep=("user_id", "city_id"))
    counts = ["click_count", "order_count", "pay_count"]
    per_city = touches.groupBy("category_id", "user_id", "city_id").agg(
        *(F.count_if(F.col("kind") == c.removesuffix("_count")).alias(c) for c in counts))
    placed = checked_join(per_city, cities.select("city_id", "area"), "city_id")
    traits = users.select("user_id", "professional", "gender").distinct()
    total = [F.sum(c).alias(c) for c in counts]
    per_area = placed.groupBy("category_id", "user_id", "area").agg(*total).withColumn("all_areas", F.lit(False))
    anywhere = placed.groupBy("category_id", "user_id").agg(*total).select(
        "category_id", "user_id", F.lit(None).cast("string").alias("area"), *counts, F.lit(True).alias("all_areas"))
    rows = per_area.unionByName(anywhere).join(traits, "user_id")
    place = [F.col(c) for c in ("category_id", "area", "all_areas")]
    profession, gender = F.col("professional"), F.col("gender")
    mixes = [[*place, profession, gender], [*place, profession], [*place, gender], place]
    return rows.groupingSets(mixes, *place, profession, gender).agg(
        (F.grouping("professional") == 1).alias("all_professions"), (F.grouping("gender") == 1).alias("all_genders"),
        *total, F.count(F.lit(1)).alias("users")).select(
        "category_id", "area", "professional", "gender", "all_areas", "all_professions", "all_genders", *counts, "users")


def user_profiles(typed: DataFrame, users: DataFrame, clicks: DataFrame, accepted: DataFrame, ban_state: DataFrame) -> DataFrame:
    """One row per user known from any table: traits, shopping totals, ad clicks and ban.

    Every source is summed up by user on its own; the sums are then put
    together by one more aggregation instead of a chain of outer joins.
    """
    kinds = {"clicks": "click", "orders": "order", "pays": "pay"}
    shopping = typed.groupBy("user_id", "session_id").agg(
        F.min("action_time").alias("first_seen"), F.max("action_time").alias("last_seen"),
        *(F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds.items()))
    shopping = shopping.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.count(F.lit(1)).alias("sessions"),
        *(F.sum(name).alias(name) for name in kinds))
    per_category = (typed.where((F.col("kind") == "click") & F.col("click_category_id").isNotNull())
                    .groupBy("user_id", "click_category_id").agg(F.count(F.lit(1)).alias("n")))
    # Most clicks first, then the smallest id.
    favourite = per_category.groupBy("user_id").agg(
        F.min(F.struct(-F.col("n"), "click_category_id"))["click_category_id"].alias("top_category"))
    ad_user = F.col("userid").alias("user_id")
    sources = [
        users.select("user_id", *TRAITS).distinct(), shopping, favourite, clicks.select(ad_user).distinct(),
        accepted.groupBy(ad_user).agg(F.count(F.lit(1)).alias("ad_clicks")), ban_state.select(ad_user, F.lit(True).alias("banned"))]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    return every.groupBy("user_id").agg(
        *(F.max(c).alias(c) for c in (*TRAITS, "first_seen", "last_seen")),
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("sessions", *kinds)), F.max("top_category").alias("top_category"),
        F.coalesce(F.max("ad_clicks"), F.lit(0)).alias("ad_clicks"), F.coalesce(F.max("banned"), F.lit(False)).alias("banned"))


# ---- DuckDB statements of the same results -------------------------------------------

AUDIENCE_CUBE_SQL = f"""WITH rows AS (SELECT t.category_id, t.kind, a.user_id, c.area, u.professional, u.gender
  FROM {DUCK_CATEGORY_TOUCHES} t JOIN (SELECT DISTINCT action_seq, user_id, city_id FROM user_visit_action) a USING (action_seq)
  JOIN city_info c USING (city_id) JOIN (SELECT DISTINCT user_id, professional, gender FROM user_info) u USING (user_id))
SELECT category_id, area, professional, gender, grouping(area) = 1 AS all_areas, grouping(professional) = 1 AS all_professions,
  grouping(gender) = 1 AS all_genders, count(*) FILTER (WHERE kind = 'click') AS click_count,
  count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count,
  count(DISTINCT user_id) AS users
FROM rows GROUP BY category_id, CUBE (area, professional, gender)"""

USER_PROFILES_SQL = duck_ads_with() + f""", acts AS (SELECT *, TRY_CAST(action_time AS TIMESTAMP) AS acted, {DUCK_KIND} AS kind
  FROM (SELECT DISTINCT * FROM user_visit_action) a
  WHERE TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL),
ids AS (SELECT user_id FROM user_info UNION SELECT user_id FROM acts UNION SELECT userid FROM clicks UNION SELECT userid FROM ad_blacklist),
shopping AS (SELECT user_id, min(acted) AS first_seen, max(acted) AS last_seen, count(DISTINCT session_id) AS sessions,
  count(*) FILTER (WHERE kind = 'click') AS clicks, count(*) FILTER (WHERE kind = 'order') AS orders,
  count(*) FILTER (WHERE kind = 'pay') AS pays FROM acts GROUP BY user_id),
favourite AS (SELECT user_id, first(click_category_id ORDER BY n DESC, click_category_id) AS top_category
  FROM (SELECT user_id, click_category_id, count(*) AS n FROM acts WHERE kind = 'click' GROUP BY ALL) c GROUP BY user_id)
SELECT user_id, age, professional, gender, first_seen, last_seen, coalesce(sessions, 0), coalesce(s.clicks, 0), coalesce(orders, 0),
  coalesce(pays, 0), top_category, (SELECT count(*) FROM accepted a WHERE a.userid = ids.user_id) AS ad_clicks,
  user_id IN (SELECT userid FROM ad_blacklist UNION SELECT userid FROM bans) AS banned
FROM ids LEFT JOIN (SELECT DISTINCT user_id, age, professional, gender FROM user_info) u USING (user_id)
LEFT JOIN shopping s USING (user_id) LEFT JOIN favourite USING (user_id)"""
