"""Running ad totals with a fixed ban list.

Without a lateness limit, every first delivery of a record counts however late
it comes.  Each micro-batch drops records at or below the highest offset seen
in their topic partition, counts the rest, and adds the counts to the keyed
totals.  What is remembered is one offset for each partition.

With a lateness limit, the totals are a watermarked streaming aggregation that
releases the state of closed days.  Both can refresh the top-3 ads of every
touched (day, area).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.timecols import MS_HOUR, truncate_ts, utc_day
from shoplens.operators import ads
from shoplens.plans.sinks import DailyTable, VersionedTable
from shoplens.streaming.realtime import CITY_SCHEMA, TOTAL_KEYS

TOP_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("area", T.StringType()),
    T.StructField("adid", T.LongType()), T.StructField("click_count", T.LongType()),
    T.StructField("rank", T.IntegerType())])


HOUR_KEYS = ["day", "hour", "area", "adid"]
HOUR_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("hour", T.TimestampType()), T.StructField("area", T.StringType()),
    T.StructField("adid", T.LongType()), T.StructField("click_count", T.LongType())])

OFFSET_SCHEMA = T.StructType([T.StructField("kafka_partition", T.IntegerType()),
                              T.StructField("max_offset", T.LongType())])


def decoded_click_stream(records: DataFrame, seed: DataFrame, lateness: str) -> DataFrame:
    """Decode a record stream and drop clicks of users on the fixed ban list.

    Redelivered copies are dropped within the event-time watermark, which also
    lets the totals downstream release closed days.
    """
    clicks = (ads.decoded_clicks(ads.parse_records(records)).withWatermark("event_ts", lateness)
              .dropDuplicatesWithinWatermark(["kafka_partition", "kafka_offset"]))
    return clicks.join(seed.select("userid"), "userid", "left_anti")


def watermarked_totals_stream(clicks: DataFrame) -> DataFrame:
    """Daily per-city totals over a click stream watermarked on event time.

    Clicks behind the watermark are dropped, and grouping on the one-day
    event-time window (not a derived date column) lets Spark release a day's
    state once the watermark passes its end.
    """
    counts = clicks.groupBy(F.window("event_ts", "1 day").alias("w"), "area", "city", "adid") \
        .agg(F.count(F.lit(1)).alias("click_count"))
    return counts.select(utc_day(F.col("w.start")).alias("day"), "area", "city", "adid", "click_count")


class KeyedTotalsSink:
    """foreachBatch sink: upsert changed totals by key; refresh touched top-3s.

    Each table version records the batch it absorbed, so a batch delivered
    again after a restart is applied once.
    """

    def __init__(self, spark: SparkSession, out_dir: str, with_top_ads: bool = False):
        self.totals = VersionedTable(spark, out_dir, "totals", CITY_SCHEMA)
        self.top_ads = VersionedTable(spark, out_dir, "top_ads", TOP_SCHEMA) if with_top_ads else None

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.select(*TOTAL_KEYS, "click_count")
        if self.totals.absorbed() < batch_id:
            kept = self.totals.read().join(changed.select(*TOTAL_KEYS), TOTAL_KEYS, "left_anti")
            self.totals.replace(kept.unionByName(changed), batch_id)
        if self.top_ads is not None and self.top_ads.absorbed() < batch_id:
            touched = changed.select("day", "area").distinct()
            full = self.totals.read().join(touched, ["day", "area"], "left_semi")
            kept = self.top_ads.read().join(touched, ["day", "area"], "left_anti")
            self.top_ads.replace(kept.unionByName(ads.daily_area_top_ads(full)), batch_id)


def undelivered(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The records beyond the highest offset seen in their topic partition, once each."""
    return (ads.distinct_records(records).join(seen, "kafka_partition", "left")
            .where(F.col("max_offset").isNull() | (F.col("kafka_offset") > F.col("max_offset"))).drop("max_offset"))


def raise_offsets(offsets: VersionedTable, seen: DataFrame, records: DataFrame, batch_id: int) -> None:
    """Remember how far a batch has read; written last, so that a batch that breaks off is counted again."""
    if offsets.absorbed() < batch_id:
        highest = records.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("max_offset"))
        offsets.replace(seen.unionByName(highest).groupBy("kafka_partition").agg(F.max("max_offset").alias("max_offset")), batch_id)


class HourlyAreaClicks:
    """foreachBatch sink: clicks per hour, area and ad, without those that arrive too late.

    Each click is judged by its own two times, so results do not depend on how
    the stream is split.  All that is remembered between batches is one offset
    for each topic partition and the counts themselves, of which a batch reads
    and rewrites only the days that its clicks fall on; an hour that no click
    in time can reach any more is never touched again.
    """

    def __init__(self, spark: SparkSession, out_dir: str, seed: DataFrame, lateness_ms: int = MS_HOUR):
        self.seed, self.lateness_ms = seed, lateness_ms
        self.counts = DailyTable(spark, out_dir, "hourly_area_ad_clicks", HOUR_SCHEMA)
        self.offsets = VersionedTable(spark, out_dir, "hourly_offsets", OFFSET_SCHEMA)

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        seen = self.offsets.read_before(batch_id)
        clicks = ads.drop_listed_users(ads.decoded_clicks(ads.parse_records(undelivered(records, seen))), self.seed)
        in_time = F.unix_micros("arrival_ts") - F.unix_micros("event_ts") <= 1000 * self.lateness_ms
        counted = ads.count_by(clicks.where(in_time).withColumn("hour", truncate_ts("event_ts", MS_HOUR)), *HOUR_KEYS)
        if self.counts.absorbed() < batch_id:
            # Kept, so that the records are read and parsed once.
            counted = counted.persist()
            try:
                days = [r[0] for r in counted.select("day").distinct().collect()]
                merged = self.counts.read(days).unionByName(counted).groupBy(*HOUR_KEYS).agg(F.sum("click_count").alias("click_count"))
                self.counts.replace_days(merged, days, batch_id)
            finally:
                counted.unpersist()
        raise_offsets(self.offsets, seen, records, batch_id)

    def table(self) -> DataFrame:
        return self.counts.read().select("hour", "area", "adid", "click_count")


class RunningTotals(KeyedTotalsSink):
    """foreachBatch sink for raw records: count each first delivery, however late."""

    def __init__(self, spark: SparkSession, out_dir: str, seed: DataFrame, with_top_ads: bool = False):
        super().__init__(spark, out_dir, with_top_ads)
        self.seed = seed
        self.offsets = VersionedTable(spark, out_dir, "offsets", OFFSET_SCHEMA)

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        seen = self.offsets.read_before(batch_id)
        clicks = ads.drop_listed_users(ads.decoded_clicks(ads.parse_records(undelivered(records, seen))), self.seed)
        # Kept, so that the records are read and parsed once.
        counted = ads.daily_city_ad_clicks(clicks).persist()
        try:
            before = self.totals.read_before(batch_id).join(counted.select(*TOTAL_KEYS), TOTAL_KEYS, "left_semi")
            changed = before.unionByName(counted).groupBy(*TOTAL_KEYS).agg(F.sum("click_count").cast("bigint").alias("click_count"))
            super().__call__(changed, batch_id)
        finally:
            counted.unpersist()
        raise_offsets(self.offsets, seen, records, batch_id)


def start_totals(totals: DataFrame, sink, checkpoint_dir: str,
                 available_now: bool = False, interval: str = "1 second"):
    writer = (totals.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_totals(spark: SparkSession, records: DataFrame, seed: DataFrame, root: str,
               with_top_ads: bool = False, lateness: str | None = None) -> KeyedTotalsSink:
    """Run the totals stream over all available records and wait for it."""
    out_dir = os.path.join(root, "out")
    if lateness:
        records = watermarked_totals_stream(decoded_click_stream(records, seed, lateness))
        sink = KeyedTotalsSink(spark, out_dir, with_top_ads)
    else:
        sink = RunningTotals(spark, out_dir, seed, with_top_ads)
    query = start_totals(records, sink, os.path.join(root, "checkpoint"), available_now=True)
    query.awaitTermination()
    sink.progress = query.recentProgress
    return sink
