"""The ad-click streaming job: decode, reject, enforce and extend bans, keep
daily totals, the per-area top ads and the last-hour trend.

The ban list feeds back into the filter of later batches, which one
streaming plan cannot express, so each micro-batch runs the whole pipeline
in ``foreachBatch``:

1. drop records already seen (per-partition offset high-water marks) and
   decode the rest; malformed records go to the rejects log;
2. drop clicks after their user's ban.  Where the counters show that a user
   reaches the threshold, or an earlier click of a banned user arrives late,
   work out the ban again from all of that user's stored clicks;
3. write this batch's changes (counters, bans, city totals, 20 s panes),
   taking back clicks that were counted before their user's ban was known;
4. rewrite the daily totals and top ads of the days that changed, and replace
   the hour-trend snapshot.

More clicks can only move a ban to an earlier time, so clicks after a ban are
never needed again, and the results do not depend on how the topic is split
into micro-batches or on the order in which its partitions are read.

Every few batches the stored changes are folded into one state table.  Once
every partition of the topic is past a second, nothing that arrives later can
set or move a ban up to it: clicks of that time are then only kept as counts,
and so are no 20 s panes that can't come into the trend's hour any more.  Folded
changes and replaced versions are removed.  A job that does not know how many
partitions its topic has keeps all clicks.

With a fixed ``trend_end``, panes are the minutes of the hour before it, and
clicks outside that hour have none.  The ban threshold and the trend end belong
to the stored results: other values need another output folder.

Step 3 writes into ``BatchLog`` partitions of its own batch id and step 4
versions each table with the batch id it has absorbed, so a batch that is
run again after a crash neither loses nor double-counts anything.  Offsets
and the batch sequence are checkpointed by Structured Streaming.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.timecols import MS_MINUTE, epoch_ms, truncate_ts
from shoplens.operators import ads
from shoplens.plans.offline import read_text, remove_folder, write_text_atomically
from shoplens.plans.sinks import DailyTable, VersionedTable
from shoplens.streaming.batchlog import BatchLog

DELTA_KINDS = {
    "offsets": ["kafka_partition", "max_offset", "arrival_ts"],
    "counters": ["userid", "day", "adid", "click_count"],
    "bans": ["userid", "arrival_ts", "day", "adid"],
    "clicks": ["userid", "arrival_ts", "day", "area", "city", "adid", "pane_start"],
    "city": ["day", "area", "city", "adid", "click_count"],
    "panes": ["adid", "pane_start", "click_count"],
    "settled": ["pane_start"],
}
REJECT_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_ts", "raw_value", "reason"]

# One delta table holds every kind of per-batch delta, so a batch writes once.
DELTA_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("max_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("userid", T.LongType()),
    T.StructField("day", T.DateType()), T.StructField("area", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("adid", T.LongType()),
    T.StructField("pane_start", T.TimestampType()), T.StructField("click_count", T.LongType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()), T.StructField("raw_value", T.StringType()),
    T.StructField("reason", T.StringType())])

CITY_SCHEMA = T.StructType([f for f in DELTA_SCHEMA.fields if f.name in DELTA_KINDS["city"]])

TOTAL_KEYS = ["day", "area", "city", "adid"]


def summed(changes: DataFrame, *keys: str) -> DataFrame:
    """Counts by key after all changes; keys whose clicks were all taken back go."""
    return (changes.groupBy(*keys).agg(F.sum("click_count").cast("bigint").alias("click_count"))
            .where(F.col("click_count") != 0))


def latest_offsets(offsets: DataFrame) -> DataFrame:
    """How far each partition was read, by offset and by arrival."""
    return offsets.groupBy("kafka_partition").agg(F.max("max_offset").alias("max_offset"), F.max("arrival_ts").alias("arrival_ts"))


class AdClickJob:
    """State, outputs and per-batch logic of the ad-click stream."""

    def __init__(self, spark: SparkSession, out_dir: str, seed: DataFrame,
                 threshold: int = ads.BAN_THRESHOLD, trend_ms: int = ads.TREND_MS,
                 fail_in_batch: int | None = None, compact_every: int = 4, topic_partitions: int | None = None,
                 trend_end: dt.datetime | None = None):
        self.spark = spark
        self.out_dir = out_dir
        self.seed = seed.select("userid", "added_at")
        self.threshold = threshold
        self.trend_ms = trend_ms
        self.trend_end = trend_end
        self.fail_in_batch = fail_in_batch
        self.topic_partitions = topic_partitions
        self.deltas = BatchLog(spark, out_dir, "deltas", DELTA_SCHEMA)
        self.reject_log = BatchLog(spark, out_dir, "rejects", REJECT_SCHEMA)
        # Running state folded up to some batch; reads take it plus later deltas.
        self.state = VersionedTable(spark, out_dir, "state", DELTA_SCHEMA)
        self.compact_every = compact_every
        self.steps: list[str] = []
        self.totals = DailyTable(spark, out_dir, "daily_city_ad_clicks", CITY_SCHEMA)
        self.top_ads = DailyTable(spark, out_dir, "daily_area_top_ads", T.StructType([
            T.StructField("day", T.DateType()), T.StructField("area", T.StringType()),
            T.StructField("adid", T.LongType()), T.StructField("click_count", T.LongType()),
            T.StructField("rank", T.IntegerType())]))
        self.trend = VersionedTable(spark, out_dir, "last_hour_ad_trend", T.StructType([
            T.StructField("adid", T.LongType()), T.StructField("minute", T.TimestampType()),
            T.StructField("click_count", T.LongType())]))

    # -- per batch -------------------------------------------------------------

    def _delta(self, kind: str, before: int | None = None) -> DataFrame:
        """State of ``kind`` after all batches, or after those before ``before``.

        Reads the newest folded state of that range and the changes written
        after it, so the read does not grow with the age of the stream.
        """
        _, start = self.state.version_before(before if before is not None else self.state.absorbed() + 1)
        folded = self.state.read_before(start + 1)
        changes = self.deltas.between(start, before)
        return (folded.unionByName(changes).where(F.col("kind") == kind).select(*DELTA_KINDS[kind]))

    def _final_second(self, offsets: DataFrame):
        """The second that every partition of the topic has reached; null if some partition wasn't seen."""
        last = offsets.agg(F.min("arrival_ts").alias("second"), F.count(F.lit(1)).alias("seen")).first()
        return last["second"].replace(microsecond=0) if self.topic_partitions and last["seen"] >= self.topic_partitions else None

    def compact(self) -> None:
        """Fold everything stored so far, while no batch is running."""
        if self.state.absorbed() < self.trend.absorbed():
            self._compact(self.trend.absorbed())

    def _compact(self, b: int) -> None:
        """Fold all changes up to batch ``b`` into one new state version, and drop what can't matter again."""
        _, before = self.state.version_before(b)
        state = {kind: self._delta(kind, b + 1) for kind in DELTA_KINDS if kind != "city"}
        state["offsets"] = latest_offsets(state["offsets"])
        state["counters"] = summed(state["counters"], "userid", "day", "adid")
        state["bans"] = ads.earliest_bans(state["bans"])
        state["panes"] = summed(state["panes"], "adid", "pane_start")
        state["clicks"] = ads.apply_bans(state["clicks"], state["bans"])
        second = self._final_second(state["offsets"])
        if second is not None:
            final = state["clicks"].where(F.col("arrival_ts") < F.lit(second))
            newest = final.select("pane_start").unionByName(state["settled"]).agg(F.max("pane_start").alias("pane_start")).first()[0]
            if newest is not None and self.trend_end is None:
                # The trend's hour never ends before the pane after this one.
                state["settled"] = self.spark.createDataFrame([(newest,)], "pane_start timestamp")
                state["panes"] = state["panes"].where(
                    epoch_ms("pane_start") >= epoch_ms(F.lit(newest)) + ads.PANE_MS - self.trend_ms)
            state["clicks"] = state["clicks"].where(F.col("arrival_ts") >= F.lit(second))
        union = None
        for kind, df in state.items():
            d = self._as_delta(kind, df)
            union = d if union is None else union.unionByName(d)
        self.state.replace(union, b)
        # If this batch is run again, it starts from the state before and the changes since.
        self.deltas.remove_own(before)

    @staticmethod
    def _as_delta(kind: str, df: DataFrame) -> DataFrame:
        present = set(df.columns)
        return df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                           if f.name != "kind" else F.lit(kind).alias("kind") for f in DELTA_SCHEMA.fields])

    def _new_records(self, batch: DataFrame, b: int) -> DataFrame:
        seen = latest_offsets(self._delta("offsets", before=b)).select("kafka_partition", F.col("max_offset").alias("_seen"))
        recs = ads.distinct_records(batch).join(seen, "kafka_partition", "left")
        return recs.where(F.col("_seen").isNull() | (F.col("kafka_offset") > F.col("_seen"))).drop("_seen")

    def _to_recheck(self, clicks: DataFrame, bans: DataFrame, b: int) -> DataFrame:
        """Users whose ban this batch may set or move: ``(userid)``."""
        keys = ["userid", "day", "adid"]
        counts = summed(self._delta("counters", before=b).unionByName(ads.user_day_ad_click_counts(clicks)), *keys)
        reached = counts.where(F.col("click_count") >= self.threshold).select("userid")
        return (clicks.select("userid").distinct()
                .join(reached.unionByName(bans.select("userid")), "userid", "left_semi"))

    def _step(self, df: DataFrame) -> DataFrame:
        """The rows written to a folder of this batch's own and read again.

        Later steps name the bans and clicks several times over.  From files each
        of them is planned and computed alone, not with all the steps before it.
        """
        path = os.path.join(self.out_dir, "steps", uuid.uuid4().hex)
        self.steps.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _forget_steps(self) -> None:
        while self.steps:
            remove_folder(self.spark, self.steps.pop())

    def _changes(self, clicks: DataFrame, b: int) -> tuple[DataFrame, DataFrame]:
        """Clicks to count (``click_count`` 1) or take back (-1), and the bans set or moved."""
        bans = ads.earliest_bans(self._delta("bans", before=b))
        clicks = self._step(ads.apply_bans(clicks, bans))
        users = self._step(self._to_recheck(clicks, bans, b))
        if users.isEmpty():
            return clicks.withColumn("click_count", F.lit(1)), bans.limit(0)
        stored = self._step(ads.apply_bans(self._delta("clicks", before=b).join(users, "userid", "left_semi"), bans))
        known = stored.unionByName(clicks.join(users, "userid", "left_semi"))
        # Clicks that are stored only as counts arrived before all others.
        keys = ["userid", "day", "adid"]
        counts = self._delta("counters", before=b).join(users, "userid", "left_semi")
        listed = ads.user_day_ad_click_counts(stored).withColumn("click_count", -F.col("click_count"))
        moved = self._step(ads.earliest_bans(ads.crossing_times(known, self.threshold, summed(counts.unionByName(listed), *keys))))
        counted = ads.apply_bans(clicks, moved).withColumn("click_count", F.lit(1))
        taken_back = ads.clicks_after_ban(stored, moved).withColumn("click_count", F.lit(-1))
        return self._step(counted.unionByName(taken_back)), moved

    def _pane_start(self):
        """The pane in which a click counts for the trend; null if it can't be in the trend."""
        if self.trend_end is None:
            return truncate_ts("event_ts", ads.PANE_MS)
        return F.when(ads.in_window_before(self.trend_end, self.trend_ms), truncate_ts("event_ts", MS_MINUTE))

    def _check_fault(self, b: int, step: str) -> None:
        if self.fail_in_batch == b and step == "after_deltas":
            raise RuntimeError(f"injected failure in batch {b}")

    def process(self, batch: DataFrame, b: int) -> None:
        # In the stream's own session, let cached tables have as many partitions as their size asks for;
        # else each step below starts a task for every shuffle partition, however small the batch.
        batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        parsed = ads.parse_records(self._new_records(batch, b)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clicks = (ads.drop_listed_users(ads.decoded_clicks(parsed), self.seed)
                      .withColumn("pane_start", self._pane_start())
                      .select(*DELTA_KINDS["clicks"]))
            changes, bans = self._changes(clicks, b)
            parts = {
                "offsets": parsed.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("max_offset"),
                                                                 F.max("arrival_ts").alias("arrival_ts")),
                "bans": bans,
                "clicks": changes.where(F.col("click_count") > 0).drop("click_count"),
                "counters": summed(changes, "userid", "day", "adid"),
                "city": summed(changes, *TOTAL_KEYS),
                "panes": summed(changes.where(F.col("pane_start").isNotNull()), "adid", "pane_start"),
            }
            union = None
            for kind, df in parts.items():
                d = self._as_delta(kind, df)
                union = d if union is None else union.unionByName(d)
            self.reject_log.write(ads.rejected_records(parsed), b)
            self.deltas.write(union, b)
            self._check_fault(b, "after_deltas")
            self._refresh(b)
            if self.compact_every and (b + 1) % self.compact_every == 0:
                self._compact(b)
        finally:
            parsed.unpersist()
            self._forget_steps()

    def _refresh(self, b: int) -> None:
        delta = self.deltas.only(b).where(F.col("kind") == "city").select(*TOTAL_KEYS, "click_count")
        days = [r[0] for r in delta.select("day").distinct().collect()]
        if self.totals.absorbed() < b:
            self.totals.replace_days(summed(self.totals.read(days).unionByName(delta), *TOTAL_KEYS), days, b)
        if self.top_ads.absorbed() < b:
            self.top_ads.replace_days(ads.daily_area_top_ads(self.totals.read(days)), days, b)
        if self.trend.absorbed() < b:
            panes = summed(self._delta("panes", before=b + 1), "adid", "pane_start")
            if self.trend_end is None:
                newest = panes.agg(F.max(epoch_ms("pane_start")).alias("_m"))
                end = newest.select((F.col("_m") + ads.PANE_MS).alias("_t")).first()[0] or 0
                panes = panes.where((epoch_ms("pane_start") >= end - self.trend_ms) & (epoch_ms("pane_start") < end))
            snapshot = (panes.groupBy("adid", truncate_ts("pane_start", MS_MINUTE).alias("minute"))
                        .agg(F.sum("click_count").cast("bigint").alias("click_count")))
            self.trend.replace(snapshot, b)

    # -- running -----------------------------------------------------------------

    def start(self, records: DataFrame, checkpoint_dir: str, available_now: bool = False,
              interval: str = "1 second"):
        self._keep_settings()
        writer = (records.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint_dir))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()

    def _keep_settings(self) -> None:
        """Refuse to go on from results of another ban threshold or trend end."""
        path = os.path.join(self.out_dir, "_SETTINGS")
        settings = f"ban threshold {self.threshold}, trend of {self.trend_ms} ms, trend end {self.trend_end}"
        stored = read_text(self.spark, path)
        if stored is None:
            write_text_atomically(self.spark, path, settings)
        elif stored != settings:
            raise ValueError(f"{self.out_dir} holds results for: {stored}; asked for: {settings}")

    # -- outputs -----------------------------------------------------------------

    def daily_totals(self) -> DataFrame:
        return self.totals.read()

    def rejects(self) -> DataFrame:
        return self.reject_log.upto()

    def ban_state(self) -> DataFrame:
        return ads.blacklist_state(self.seed, ads.earliest_bans(self._delta("bans")))

    def counters(self) -> DataFrame:
        return summed(self._delta("counters"), "userid", "day", "adid")

    def top_ads_table(self) -> DataFrame:
        return self.top_ads.read()

    def trend_table(self) -> DataFrame:
        return self.trend.read()

    def dashboard_store(self) -> DataFrame:
        """Everything that dashboards look up, one row per entry.

        ``store`` names the part, the other columns are its key, and ``value``
        is a count or a JSON text.  This is a view of the stored tables: it is as
        new as the last finished micro-batch, and a filter on ``store`` reads
        only that part.
        """
        return ads.dashboard_entries(self.ban_state(), self.counters(), self.daily_totals(), self.top_ads_table(),
                                     self.trend_table())
