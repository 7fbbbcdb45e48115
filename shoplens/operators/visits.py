"""Visits: a user's actions regrouped by idle time, whatever their session ids.

A logged session id can recur for weeks, so it does not say when somebody came
and left.  A visit ends when its user does nothing for the idle limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timecols import MS_MINUTE, epoch_ms, floor_ms
from shoplens.operators.actions import DUCK_DISTINCT_ACTIONS


def user_visits(typed: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """One row per visit with its time span, entry and exit page and counts.

    Two actions in one slot of the clock as long as the idle limit are always
    less than that limit apart, so they belong to one visit.  Actions are
    therefore summed up by slot, with map-side partial sums, and only slots are
    put in order: a user has no more of them than the log has half hours,
    however many actions a crawler makes.
    """
    if idle_minutes <= 0:
        raise ValueError("idle_minutes must be above 0")
    idle_ms = idle_minutes * MS_MINUTE
    place = F.struct("action_time", "action_seq", "page_id")
    by_session = typed.groupBy("user_id", floor_ms(epoch_ms("action_time"), idle_ms).alias("slot"), "session_id").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("kind") == "pay").alias("pays"))
    slots = by_session.groupBy("user_id", "slot").agg(
        F.min("first.action_time").alias("start"), F.max("last.action_time").alias("end"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    idle = epoch_ms("start") - epoch_ms(F.lag("end").over(in_order))
    slots = slots.withColumn("opens", F.when(idle.isNull() | (idle >= idle_ms), F.col("start")))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = slots.select("user_id", "slot", F.max("opens").over(so_far).alias("visit_start"))
    # Sessions are counted in two steps, so that none of a crawler's visits is one task's work.
    sessions = by_session.join(slots, ["user_id", "slot"]).groupBy("user_id", "visit_start", "session_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("actions").alias("actions"), F.sum("pays").alias("pays"))
    visits = sessions.groupBy("user_id", "visit_start").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("actions").alias("actions"),
        F.count(F.lit(1)).alias("sessions"), F.sum("pays").alias("pays"))
    return visits.select("user_id", "visit_start", F.col("last.action_time").alias("visit_end"),
                         F.col("first.page_id").alias("entry_page"), F.col("last.page_id").alias("exit_page"),
                         "actions", "sessions", "pays")


# ---- DuckDB statement of the same result ----------------------------------------------

USER_VISITS_SQL = f"""WITH typed AS (SELECT *, TRY_CAST(action_time AS TIMESTAMP) AS acted FROM {DUCK_DISTINCT_ACTIONS} a
  WHERE TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL),
gaps AS (SELECT *, coalesce(acted - lag(acted) OVER (PARTITION BY user_id ORDER BY acted, action_seq) >= INTERVAL 30 MINUTE, TRUE) AS opens FROM typed),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY acted, action_seq) AS visit FROM gaps)
SELECT user_id, min(acted) AS visit_start, max(acted) AS visit_end, first(page_id ORDER BY acted, action_seq) AS entry_page,
  last(page_id ORDER BY acted, action_seq) AS exit_page, count(*) AS actions, count(DISTINCT session_id) AS sessions,
  count(*) FILTER (WHERE kind = 'pay') AS pays FROM numbered GROUP BY user_id, visit"""
