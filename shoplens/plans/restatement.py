"""Lift wrong bans of ad clickers, and restate the stored totals with the clicks that they had dropped."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators import ads
from shoplens.operators.joins import checked_join
from shoplens.plans.sinks import DailyTable, VersionedTable, merge_counts

TOTAL_KEYS = ["day", "area", "city", "adid"]


@dataclass
class AdStore:
    """The stored ban set, daily totals and top ads of the ad clicks."""
    bans: VersionedTable
    totals: DailyTable
    top_ads: DailyTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> AdStore:
        schema = T.StructType.fromDDL
        return cls(VersionedTable(spark, root, "bans", schema("userid bigint, source string, banned_at timestamp")),
                   DailyTable(spark, root, "daily_city_ad_clicks", schema("day date, area string, city string, adid bigint, click_count bigint")),
                   DailyTable(spark, root, "daily_area_top_ads", schema("day date, area string, adid bigint, click_count bigint, rank int")))

    def fill(self, clicks: DataFrame, seed: DataFrame, threshold: int = ads.BAN_THRESHOLD, update_id: int = 0) -> None:
        """Write all three tables from the whole click log."""
        self.bans.replace(ads.blacklist_state(seed, ads.detect_bans(clicks, seed, threshold)), update_id)
        totals = ads.daily_city_ad_clicks(ads.accepted_clicks(clicks, seed, threshold))
        self.totals.replace_days(totals, [], update_id)
        self.top_ads.replace_days(ads.daily_area_top_ads(self.totals.read()), [], update_id)


def dropped_clicks(clicks: DataFrame, bans: DataFrame) -> DataFrame:
    """The clicks that ``bans`` keep out: all of a listed user, and those after the second of a stream ban."""
    bans = bans.select(F.col("userid").alias("_banned"), "source", "banned_at")
    found = checked_join(clicks, bans, F.col("userid") == F.col("_banned"))
    after = F.date_trunc("second", F.col("arrival_ts")) > F.col("banned_at")
    return found.where((F.col("source") == "seed") | after).select(*clicks.columns)


def lift_bans(store: AdStore, clicks: DataFrame, lifted: DataFrame, update_id: int) -> DataFrame:
    """Take the users of ``lifted`` out of the ban set and give their clicks back.

    Returns each total that changed with its old and new count.  Only the days
    of returned clicks are rewritten.  Users who aren't banned, and ids listed
    twice, change nothing.  Every table records the update: run again with the
    same ``update_id``, for instance after a crash in between, this completes the
    update and counts nothing twice.
    """
    banned = store.bans.read_before(update_id)
    returned = ads.daily_city_ad_clicks(dropped_clicks(clicks, banned.join(lifted.select("userid"), "userid", "left_semi")))
    if store.totals.absorbed() < update_id:
        returned = returned.persist()
        days = [r.day for r in returned.select("day").distinct().collect()]
        store.totals.replace_days(merge_counts(store.totals.read(days), returned, TOTAL_KEYS), days, update_id)
        returned.unpersist()
    before, now = store.totals.day_folders(update_id), store.totals.day_folders()
    days = [day for day, folder in now.items() if before.get(day) != folder]
    if store.top_ads.absorbed() < update_id:
        store.top_ads.replace_days(ads.daily_area_top_ads(store.totals.read(days)), days, update_id)
    if store.bans.absorbed() < update_id:
        store.bans.replace(banned.join(lifted.select("userid"), "userid", "left_anti"), update_id)
    old = store.totals.read(days, before=update_id).withColumnRenamed("click_count", "old_count")
    new = store.totals.read(days).withColumnRenamed("click_count", "new_count")
    same_key = [new[c].eqNullSafe(old[c]) for c in TOTAL_KEYS]
    old_count = F.coalesce(old["old_count"], F.lit(0))
    return (new.join(old, same_key, "left").where(new["new_count"] != old_count)
            .select(*(new[c] for c in TOTAL_KEYS), old_count.alias("old_count"), "new_count"))
