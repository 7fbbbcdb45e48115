"""The streaming jobs end where the batch forms are, across crashes and replays.

Records are made up for the tests (see test_golden).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.operators import ads
from shoplens.plans.sinks import DailyTable
from shoplens.schemas import AD_BLACKLIST
from shoplens.sources import tables
from shoplens.streaming.realtime import CITY_SCHEMA, AdClickJob
from shoplens.streaming.running import run_totals
from shoplens.streaming.sources import replay_records
from tests.conftest import rows_of_spark, sf_dir
from tests.test_golden import ad_records


def stage(spark, folder, records, batches=3):
    """One file per arrival second, oldest first."""
    records = records.withColumn("_s", F.unix_seconds("arrival_ts"))
    seconds = sorted(r[0] for r in records.select("_s").distinct().collect())
    for s in seconds[:batches] if batches else seconds:
        records.where(F.col("_s") == s).drop("_s").coalesce(1).write.mode("append").parquet(folder)
    return seconds


def run_job(spark, root, seed, fail_in_batch=None, **options):
    job = AdClickJob(spark, os.path.join(root, "out"), seed, threshold=3, fail_in_batch=fail_in_batch,
                     **{"compact_every": 2} | options)
    q = job.start(replay_records(spark, os.path.join(root, "in")), os.path.join(root, "ck"),
                  available_now=True)
    q.awaitTermination()
    return job


def batch_truth(spark, seed):
    clicks = ads.decode_clicks(ad_records(spark))
    accepted = ads.accepted_clicks(clicks, seed, threshold=3)
    return accepted, ads.daily_city_ad_clicks(accepted)


def test_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    seed = spark.createDataFrame([], AD_BLACKLIST)
    stage(spark, os.path.join(root, "in"), ad_records(spark), batches=None)
    job = run_job(spark, root, seed)
    accepted, totals = batch_truth(spark, seed)
    assert rows_of_spark(job.daily_totals()) == rows_of_spark(totals)
    assert rows_of_spark(job.top_ads_table()) == rows_of_spark(ads.daily_area_top_ads(totals))
    assert rows_of_spark(job.trend_table()) == rows_of_spark(ads.last_hour_ad_trend(accepted))
    assert rows_of_spark(job.counters()) == rows_of_spark(ads.user_day_ad_click_counts(accepted))
    assert [r.userid for r in job.ban_state().collect()] == [1]
    assert job.rejects().count() == 5


def test_crash_and_restart(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    seed = spark.createDataFrame([], AD_BLACKLIST)
    records = ad_records(spark)
    seconds = stage(spark, os.path.join(root, "in"), records, batches=2)
    with pytest.raises(Exception, match="injected failure"):
        run_job(spark, root, seed, fail_in_batch=1)
    run_job(spark, root, seed)
    rest = records.where(F.unix_seconds("arrival_ts") > seconds[1])
    stage(spark, os.path.join(root, "in"), rest, batches=None)
    job = run_job(spark, root, seed)
    _, totals = batch_truth(spark, seed)
    assert rows_of_spark(job.daily_totals()) == rows_of_spark(totals)
    assert job.rejects().count() == 5


def test_running_totals_with_fixed_ban_list(spark):
    root = tempfile.mkdtemp(prefix="totals-")
    seed = spark.createDataFrame([(3, None)], AD_BLACKLIST)
    stage(spark, os.path.join(root, "in"), ad_records(spark), batches=None)
    sink = run_totals(spark, replay_records(spark, os.path.join(root, "in")), seed, root, with_top_ads=True)
    allowed = ads.drop_listed_users(ads.decode_clicks(ad_records(spark)), seed)
    totals = ads.daily_city_ad_clicks(allowed)
    assert rows_of_spark(sink.totals.read()) == rows_of_spark(totals)
    assert rows_of_spark(sink.top_ads.read()) == rows_of_spark(ads.daily_area_top_ads(totals))


def stage_split(log, split, folder):
    """Write a topic by arrival time, by topic partition or as one file."""
    if split == "arrival":
        middle = log.agg(F.expr("percentile_approx(arrival_ts, 0.5)")).first()[0]
        parts = [log.where(F.col("arrival_ts") <= F.lit(middle)), log.where(F.col("arrival_ts") > F.lit(middle))]
    elif split == "partition":
        parts = [log.where(F.col("kafka_partition") == r[0]) for r in log.select("kafka_partition").distinct().collect()]
    else:
        parts = [log]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("split", ["arrival", "partition", "whole"])
def test_totals_count_every_first_delivery(spark, split):
    root = tempfile.mkdtemp(prefix="split-")
    seed = spark.createDataFrame([], AD_BLACKLIST)
    log = tables.ads_log(spark, sf_dir("sf0.001"))
    stage_split(log, split, os.path.join(root, "in"))
    sink = run_totals(spark, replay_records(spark, os.path.join(root, "in")), seed, root)
    assert rows_of_spark(sink.totals.read()) == rows_of_spark(ads.daily_city_ad_clicks(ads.decode_clicks(log)))


@pytest.mark.parametrize("split", ["arrival", "partition", "whole"])
def test_bans_do_not_depend_on_the_split(spark, split):
    root = tempfile.mkdtemp(prefix="bans-")
    seed = spark.createDataFrame([], AD_BLACKLIST)
    log = tables.ads_log(spark, sf_dir("sf0.001"))
    stage_split(log, split, os.path.join(root, "in"))
    partitions = log.select("kafka_partition").distinct().count()
    job = run_job(spark, root, seed, compact_every=1, topic_partitions=partitions)
    clicks = ads.decode_clicks(log)
    bans = ads.detect_bans(clicks, seed, threshold=3)
    accepted = ads.accepted_clicks(clicks, seed, threshold=3)
    totals = ads.daily_city_ad_clicks(accepted)
    assert bans.count() > 0 and accepted.count() < clicks.count()
    assert rows_of_spark(job.ban_state()) == rows_of_spark(ads.blacklist_state(seed, bans))
    assert rows_of_spark(job.daily_totals()) == rows_of_spark(totals)
    assert rows_of_spark(job.counters()) == rows_of_spark(ads.user_day_ad_click_counts(accepted))
    assert rows_of_spark(job.top_ads_table()) == rows_of_spark(ads.daily_area_top_ads(totals))
    assert rows_of_spark(job.trend_table()) == rows_of_spark(ads.last_hour_ad_trend(accepted))


def test_watermark_longer_than_delays_keeps_everything(spark):
    accepted, totals = batch_truth(spark, spark.createDataFrame([], AD_BLACKLIST))
    assert rows_of_spark(ads.watermarked_city_totals(accepted, 10 ** 9)) == rows_of_spark(totals)
    # with no lateness allowed, a click older than the newest earlier event drops
    strict = ads.watermarked_city_totals(accepted, 0)
    assert strict.agg(F.sum("click_count")).first()[0] <= accepted.count()


def test_watermarked_stream_releases_closed_days(spark):
    import datetime as dt
    from shoplens.schemas import ADS_LOG
    root = tempfile.mkdtemp(prefix="wm-")
    seed = spark.createDataFrame([], AD_BLACKLIST)
    records = ad_records(spark, with_copies=False)
    # a made-up click three days later moves event time past the first day
    later = spark.createDataFrame(
        [(0, 100, dt.datetime(2019, 3, 23, 12, 0, tzinfo=dt.timezone.utc),
          f"{1553076000000 + 3 * 86400000},North,A,7,1")], ADS_LOG)
    stage(spark, os.path.join(root, "in"), records, batches=None)
    later.coalesce(1).write.mode("append").parquet(os.path.join(root, "in"))
    sink = run_totals(spark, replay_records(spark, os.path.join(root, "in")), seed, root,
                      lateness="10 minutes")
    got = rows_of_spark(sink.totals.read())
    allowed = ads.decode_clicks(records.unionByName(later))
    assert got == rows_of_spark(ads.daily_city_ad_clicks(allowed))
    removed = sum(op.get("numRowsRemoved", 0) for p in sink.progress for op in p.get("stateOperators", [])
                  if p is not None)
    assert removed > 0


def test_updates_leave_other_days_files_alone(spark, tmp_path):
    import datetime as dt
    table = DailyTable(spark, str(tmp_path), "totals", CITY_SCHEMA)
    days = [dt.date(2026, 5, d) for d in range(1, 4)]
    rows = lambda n, *which: spark.createDataFrame([(days[d], "North", "A", 1, n) for d in which], CITY_SCHEMA)
    table.replace_days(rows(1, 0, 1), days[:2], 0)
    first = table.day_folders()
    for batch in range(1, 8):
        table.replace_days(rows(batch, 1), [days[1]], batch)
    assert table.day_folders()["2026-05-01"] == first["2026-05-01"] and table.absorbed() == 7
    assert sorted((r.day, r.click_count) for r in table.read().collect()) == [(days[0], 1), (days[1], 7)]
    assert [r.click_count for r in table.read([days[1]], before=7).collect()] == [6]
    # Only the folders that the last updates name are left.
    assert len(list(tmp_path.glob("totals/v-*/of=2026-05-02"))) == DailyTable.KEEP
    table.replace_days(rows(0), [days[1]], 8)
    assert [r.day for r in table.read().collect()] == [days[0]]


def test_stored_clicks_and_batches_stay_bounded(spark):
    root = tempfile.mkdtemp(prefix="bounded-")
    seed = spark.createDataFrame([], AD_BLACKLIST)
    # made-up clicks of three topic partitions, one a minute for six hours
    clock = lambda i: F.timestamp_seconds(F.lit(1_780_000_000) + 60 * i)
    log = spark.range(360).select(
        (F.col("id") % 3).cast("int").alias("kafka_partition"), F.floor(F.col("id") / 3).alias("kafka_offset"), clock(F.col("id")).alias("arrival_ts"),
        F.concat_ws(",", F.unix_millis(clock(F.col("id"))), F.lit("North"), F.lit("A"), F.col("id") % 200, F.lit(1)).alias("value"))
    for hour in range(6):
        since = F.unix_seconds("arrival_ts") - 1_780_000_000
        log.where(F.floor(since / 3600) == hour).coalesce(1).write.mode("append").parquet(os.path.join(root, "in"))
    job = run_job(spark, root, seed, compact_every=1, topic_partitions=3)
    state = job.state.read().groupBy("kind").count().collect()
    kept = {r["kind"]: r["count"] for r in state}
    # The trend's hour before the last final click, and the three clicks that are not final.
    assert kept["clicks"] <= 3 and kept["panes"] <= 60 + 3 and kept["counters"] >= 200
    assert len([d for d in os.listdir(os.path.join(root, "out", "deltas")) if d.startswith("batch_id=")]) <= 2
    assert job.daily_totals().agg(F.sum("click_count")).first()[0] == 360


@pytest.mark.parametrize("split", ["arrival", "partition"])
def test_dashboard_store_up_to_a_chosen_time(spark, split):
    root = tempfile.mkdtemp(prefix="stream-")
    seed = spark.createDataFrame([(77, None)], AD_BLACKLIST)
    log = ad_records(spark)
    clicks = ads.decode_clicks(log)
    # Neither end of this hour is the edge of a minute.
    end = clicks.agg(F.max("event_ts")).first()[0] - dt.timedelta(seconds=17, milliseconds=5)
    key = F.unix_seconds("arrival_ts") if split == "arrival" else -F.col("kafka_partition")
    log = log.withColumn("_k", key)
    for k in sorted(r[0] for r in log.select("_k").distinct().collect()):
        log.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(os.path.join(root, "in"))
    partitions = log.select("kafka_partition").distinct().count()
    store = run_job(spark, root, seed, trend_end=end, topic_partitions=partitions).dashboard_store()
    accepted = ads.accepted_clicks(clicks, seed, threshold=3)
    totals = ads.daily_city_ad_clicks(accepted)
    want = ads.dashboard_entries(
        ads.blacklist_state(seed, ads.detect_bans(clicks, seed, 3)), ads.user_day_ad_click_counts(accepted), totals,
        ads.daily_area_top_ads(totals), ads.last_hour_ad_trend(accepted, end))
    assert rows_of_spark(store) == rows_of_spark(want)
    assert {r.store for r in store.select("store").distinct().collect()} == {
        "blacklist", "user:day:adsclick", "day:area:city:adsCount", "area:ads:top3", "dd"}
    with pytest.raises(ValueError, match="ban threshold 3"):
        run_job(spark, root, seed, topic_partitions=partitions)


def click_records(spark, users, arrival="2026-05-02 10:00:00"):
    """Made-up records of one topic partition: a click on ad 7 for each user, a second apart."""
    start = dt.datetime.fromisoformat(arrival).replace(tzinfo=dt.timezone.utc)
    rows = [(0, i, start + dt.timedelta(seconds=i), f"{int((start.timestamp() + i) * 1000)},North,Harrowgate,{user},7")
            for i, user in enumerate(users)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, arrival_ts timestamp, value string")


def read_count(df):
    """``df`` and a counter of the rows that are read from it."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read


def test_filters_on_clicks_do_not_parse_the_record_again(spark):
    clicks = ads.decoded_clicks(ads.parse_records(ads.distinct_records(click_records(spark, [1, 2]))))
    late = clicks.where((F.col("adid") > 5) & (F.col("event_ts") <= F.col("arrival_ts")))
    assert late._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert late.count() == 2


def test_changes_of_a_batch_with_a_new_ban_are_read_from_files(spark, tmp_path):
    seed = spark.createDataFrame([], "userid long, added_at timestamp")
    job = AdClickJob(spark, str(tmp_path), seed, threshold=2)
    clicks = ads.decoded_clicks(ads.parse_records(click_records(spark, [1, 1, 1, 2]))).withColumn("pane_start", F.col("event_ts"))
    changes, bans = job._changes(clicks.select("userid", "arrival_ts", "day", "area", "city", "adid", "pane_start"), 0)
    assert "Join" not in changes._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.userid for r in changes.collect()) == [1, 1, 2]
    assert [r.userid for r in bans.collect()] == [1]
    job._forget_steps()
    assert os.listdir(tmp_path / "steps") == []


def test_running_counts_read_the_clicks_of_a_batch_once(spark, tmp_path, monkeypatch):
    from shoplens.streaming import running
    seed = spark.createDataFrame([], "userid long, added_at timestamp")
    for sink in (running.HourlyAreaClicks, running.RunningTotals):
        clicks, read = read_count(ads.decoded_clicks(ads.parse_records(click_records(spark, [1, 1, 2]))))
        monkeypatch.setattr(ads, "decoded_clicks", lambda parsed, clicks=clicks: clicks)
        sink(spark, str(tmp_path / sink.__name__), seed)(click_records(spark, [1, 1, 2]), 0)
        monkeypatch.undo()
        assert read.value == 3
