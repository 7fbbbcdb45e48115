"""Approximate statistics: distinct users, session-length quantiles, heavy
products and ban detection from compact counters.

All are built-in aggregates that merge partial results across tasks, so
they stay one shuffle of small sketch or counter rows however large the
input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import known_id
from shoplens.operators.actions import distinct_actions
from shoplens.operators.joins import bounded_broadcast

# HLL sketch size: 2^14 buckets, relative standard error below 1%.
HLL_LG_K = 14


def user_sketches(df: DataFrame, keys, user_col: str) -> DataFrame:
    """Per key: a mergeable HLL sketch of distinct users (``sketch``, binary)."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(user_col, HLL_LG_K).alias("sketch"))


def merge_sketches(sketches: DataFrame, keys) -> DataFrame:
    """Union sketches that share a key (for example two halves of the data)."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate(sketches: DataFrame, keys, out: str = "unique_users") -> DataFrame:
    return sketches.select(*keys, F.hll_sketch_estimate("sketch").cast("double").alias(out))


def approx_daily_ad_unique_users(accepted: DataFrame) -> DataFrame:
    """Estimated distinct users per (day, adid) over accepted clicks."""
    return estimate(user_sketches(accepted, ["day", "adid"], "userid"), ["day", "adid"])


def approx_category_unique_users(actions: DataFrame) -> DataFrame:
    """Estimated distinct users per clicked category.

    Exact copies cannot change a distinct count, so no de-duplication
    shuffle is needed before the sketch.
    """
    clicks = actions.where(known_id("click_category_id")).select(
        F.col("click_category_id").alias("category_id"), "user_id")
    return estimate(user_sketches(clicks, ["category_id"], "user_id"), ["category_id"])


def approx_session_length_quantiles(actions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day of a session's first action: session count and p50/p90/p99 length.

    ``percentile_approx`` keeps a mergeable quantile summary per day whose rank
    error is at most ``sessions / accuracy``.
    """
    rows = distinct_actions(actions, ["session_id", "action_time"])
    sessions = rows.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("length"), F.min("action_time").alias("_first"))
    sessions = sessions.withColumn("day", F.substring("_first", 1, 10).try_cast("date"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    per_day = sessions.groupBy("day").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return per_day.select("day", "sessions", *[F.col("_q")[i].cast("bigint").alias(n)
                                                for i, n in enumerate(("p50", "p90", "p99"))])


def area_heavy_products(enriched_clicks: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of their area's product clicks.

    Counts per (area, product) are partially aggregated map-side, so the
    shuffle carries one row per key per task; the counts are then exact,
    which meets any error allowance on the estimate.
    """
    counts = enriched_clicks.groupBy("area", F.col("click_product_id").alias("product_id")) \
        .agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("area").agg(F.sum("n").alias("_area_n"))
    return (counts.join(bounded_broadcast(totals), "area")
            .where(F.col("n") >= F.col("_area_n") * share)
            .select("area", "product_id", F.col("n").cast("double").alias("est_clicks")))


def count_min_bans(clicks: DataFrame, seed: DataFrame, threshold: int = 100,
                   epsilon: float = 0.0005, depth: int = 7) -> DataFrame:
    """Users whose per-day count-min estimate on some ad reaches ``threshold``.

    Each day keeps ``depth`` rows of ``ceil(e / epsilon)`` counters over
    hashed (userid, adid) keys.  A count-min estimate never undercounts, so
    no true ban is missed; with high probability it overcounts by at most
    ``epsilon`` times the day's clicks.  The counter table has
    days x depth x width rows whatever the number of users; the planner
    broadcasts it into the candidate lookup whenever it is under the
    broadcast threshold.
    """
    width = math.ceil(math.e / epsilon)
    allowed = clicks.join(seed.select("userid").distinct(), "userid", "left_anti")
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_row")
    hashed = allowed.select("day", "userid", "adid", rows)
    bucket = F.pmod(F.xxhash64("userid", "adid", "_row"), F.lit(width)).alias("_bucket")
    counters = hashed.groupBy("day", "_row", bucket).agg(F.count(F.lit(1)).alias("_n"))
    keys = allowed.select("day", "userid", "adid").distinct().select("day", "userid", "adid", rows)
    keys = keys.withColumn("_bucket", F.pmod(F.xxhash64("userid", "adid", "_row"), F.lit(width)))
    est = (keys.join(counters, ["day", "_row", "_bucket"])
           .groupBy("day", "userid", "adid").agg(F.min("_n").alias("_est")))
    return est.where(F.col("_est") >= threshold).select("userid").distinct()
