"""Ad-click analytics in batch form: decoding, bans, accepted clicks and totals.

The same functions serve the streaming jobs (each micro-batch is a DataFrame)
and backfills over a stored topic.  A record is identified by
``(kafka_partition, kafka_offset)``; redelivered copies of a record count once,
while a producer retry at another offset is another click.

Micro-batches are the whole seconds of ``arrival_ts``.  A user who reaches
``threshold`` clicks on one ad in one (UTC) day is banned from the batch
after the one that crossed the threshold; that batch passes whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import integer_or_null, single_key_objects_json
from shoplens.functions.timecols import (MS_HOUR, MS_MINUTE, date_text, epoch_ms,
                                         truncate_ts, utc_day, utc_hh_mm)
from shoplens.operators.areas import share_by_name
from shoplens.operators.ranking import top_k_per_group
from shoplens.session import checkpoint_root

BAN_THRESHOLD = 100
# Largest epoch-millisecond magnitude a Spark timestamp (microseconds in 64 bits) holds.
MAX_EVENT_MS = (2 ** 63 - 1) // 1000
PANE_MS = 20_000
TREND_MS = 60 * MS_MINUTE

DASHBOARD_COLUMNS = {"day": "date", "area": "string", "city": "string", "userid": "bigint", "adid": "bigint",
                     "value": "string"}

CLICK_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_ts", "event_ts", "day",
                 "area", "city", "userid", "adid"]


# ---- decoding -------------------------------------------------------------------

def distinct_records(ads_log: DataFrame) -> DataFrame:
    """One row per delivered record ``(kafka_partition, kafka_offset)``.

    Redelivered copies are exact, so a hash ``distinct`` over the record's
    columns is exact and avoids a sort-based first-value aggregate.
    """
    return ads_log.select("kafka_partition", "kafka_offset", "arrival_ts", "value").distinct()


def parse_records(records: DataFrame) -> DataFrame:
    """Split each ``value`` and classify it; adds the typed fields and ``reason``.

    ``reason`` is null for a valid record, else the first that applies:
    null_value, empty, field_count or bad_number.  The value is split once
    and each number parsed once, in staged projections.  The fields come out of
    a list of one entry, because filters on plain columns would move below the
    projections and parse the text again for every field they name.
    """
    base = ["kafka_partition", "kafka_offset", "arrival_ts", "value"]
    split = records.select(*base, F.split(F.col("value"), ",", -1).alias("_f"))
    typed = split.select(
        *base, F.size("_f").alias("_n"), F.get("_f", 1).alias("_area"), F.get("_f", 2).alias("_city"),
        *[integer_or_null(F.get("_f", i)).alias(name) for i, name in ((0, "_ms"), (3, "_uid"), (4, "_ad"))])
    # Epoch milliseconds beyond what a timestamp can hold (about +-292,000
    # years) cannot be a click time; they are rejected as bad numbers rather
    # than failing the conversion.
    ms_ok = F.col("_ms").between(-MAX_EVENT_MS, MAX_EVENT_MS)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("value") == "", F.lit("empty"))
              .when(F.col("_n") != 5, F.lit("field_count"))
              .when(F.col("_ms").isNull() | F.col("_uid").isNull() | F.col("_ad").isNull() | ~ms_ok,
                    F.lit("bad_number")))
    classified = typed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    fields = F.struct(
        "reason",
        F.when(ok, F.timestamp_millis("_ms")).alias("event_ts"),
        F.when(ok, F.col("_area")).alias("area"), F.when(ok, F.col("_city")).alias("city"),
        F.when(ok, F.col("_uid")).alias("userid"), F.when(ok, F.col("_ad")).alias("adid"))
    return classified.select(*base, F.inline(F.array(fields)))


def decoded_clicks(parsed: DataFrame) -> DataFrame:
    # A valid record always has a user id; stating it keeps every consumer of
    # the decoded clicks on one identical plan, so the de-duplication shuffle
    # is shared (exchange reuse) instead of repeated per consumer.
    return (parsed.where(F.col("reason").isNull() & F.col("userid").isNotNull())
            .withColumn("day", utc_day("event_ts"))
            .select(*CLICK_COLUMNS))


def rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "arrival_ts", F.col("value").alias("raw_value"), "reason")


def decode_clicks(ads_log: DataFrame) -> DataFrame:
    """Typed clicks, one per valid delivered record."""
    return decoded_clicks(parse_records(distinct_records(ads_log)))


def reject_records(ads_log: DataFrame) -> DataFrame:
    """Malformed records with partition, offset, raw value and reason."""
    return rejected_records(parse_records(distinct_records(ads_log)))


# ---- bans -----------------------------------------------------------------------

def drop_listed_users(clicks: DataFrame, ban_list: DataFrame) -> DataFrame:
    """Clicks of users not on ``ban_list``; a listed ban covers every ad and day.

    The ban list grows with the user base, so no broadcast is forced: Spark
    broadcasts it when its size estimate is under the broadcast threshold,
    and adaptive execution re-plans a shuffle join once the real size is known.
    """
    kept = clicks.join(ban_list.select("userid"), "userid", "left_anti")
    return kept.select(*clicks.columns)


def crossing_times(clicks: DataFrame, threshold: int = BAN_THRESHOLD, earlier: DataFrame | None = None) -> DataFrame:
    """Per (userid, day, adid) reaching ``threshold``: arrival of the threshold-th click.

    ``earlier`` has a ``click_count`` of clicks that arrived before all of
    ``clicks`` and count too.

    ``row_number() <= threshold`` is planned as a WindowGroupLimit, so each
    map task forwards at most ``threshold`` rows of a group: a flooding user's
    group never reaches one task whole.
    """
    w = Window.partitionBy("userid", "day", "adid").orderBy("arrival_ts")
    ranked = (clicks.select("userid", "day", "adid", "arrival_ts")
              .withColumn("_n", F.row_number().over(w))
              .where(F.col("_n") <= threshold))
    if earlier is None:
        return ranked.where(F.col("_n") == threshold).drop("_n")
    counted = ranked.join(earlier, ["userid", "day", "adid"], "left")
    return (counted.where(F.col("_n") == threshold - F.coalesce("click_count", F.lit(0)))
            .select("userid", "day", "adid", "arrival_ts"))


def detect_bans(clicks: DataFrame, seed: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Users the stream bans: ``(userid, ban_second, day, adid)``.

    The ban happens at the earliest crossing over the user's (day, adid)
    pairs; ties go to the smallest day, then adid.  Seed-listed users are never
    counted.
    """
    return earliest_bans(crossing_times(drop_listed_users(clicks, seed), threshold)).drop("arrival_ts")


def earliest_bans(crossings: DataFrame) -> DataFrame:
    """Each user's first crossing: ``(userid, arrival_ts, ban_second, day, adid)``."""
    first = (crossings.groupBy("userid")
             .agg(F.min(F.struct("arrival_ts", "day", "adid")).alias("_f")))
    return first.select("userid", "_f.arrival_ts", F.date_trunc("second", "_f.arrival_ts").alias("ban_second"),
                        "_f.day", "_f.adid")


def apply_bans(clicks: DataFrame, bans: DataFrame) -> DataFrame:
    """Keep a banned user's clicks up to and including the second of their ban."""
    joined = clicks.join(bans.select("userid", "ban_second"), "userid", "left")
    return (joined.where(F.col("ban_second").isNull()
                         | (F.date_trunc("second", F.col("arrival_ts")) <= F.col("ban_second")))
            .select(*clicks.columns))


def clicks_after_ban(clicks: DataFrame, bans: DataFrame) -> DataFrame:
    """The clicks that ``apply_bans`` leaves out."""
    joined = clicks.join(bans.select("userid", "ban_second"), "userid")
    return (joined.where(F.date_trunc("second", F.col("arrival_ts")) > F.col("ban_second"))
            .select(*clicks.columns))


def accepted_clicks(clicks: DataFrame, seed: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Clicks that pass the seed list and the stream's own bans."""
    allowed = drop_listed_users(clicks, seed)
    return apply_bans(allowed, detect_bans(clicks, seed, threshold))


def ban_threshold_review(clicks: DataFrame, seed: DataFrame, thresholds=(10, 20, 50, 100, 200)) -> DataFrame:
    """Per candidate threshold: users it would ban, and clicks it would accept and drop.

    One ranking of each user's clicks on an ad and day gives the crossings of all
    thresholds, and one pass over the clicks counts for all of them.
    """
    thresholds = sorted(set(thresholds))
    spark = clicks.sparkSession
    allowed = drop_listed_users(clicks, seed)
    w = Window.partitionBy("userid", "day", "adid").orderBy("arrival_ts")
    ranked = (allowed.select("userid", "day", "adid", "arrival_ts").withColumn("_n", F.row_number().over(w))
              .where(F.col("_n") <= thresholds[-1]))
    second = F.date_trunc("second", F.col("arrival_ts"))
    bans = ranked.groupBy("userid").agg(*(F.min(F.when(F.col("_n") == t, second)).alias(f"_ban{t}") for t in thresholds))
    bans = bans.where(F.col(f"_ban{thresholds[0]}").isNotNull())
    accepted = lambda t: F.col(f"_ban{t}").isNull() | (second <= F.col(f"_ban{t}"))
    counts = allowed.join(bans, "userid", "left").agg(*(F.count_if(accepted(t)).alias(f"_kept{t}") for t in thresholds))
    users = bans.agg(*(F.count(f"_ban{t}").alias(f"_users{t}") for t in thresholds))
    total = clicks.agg(F.count(F.lit(1)).alias("_all"))
    rows = F.explode(F.array(*(F.struct(F.lit(t).alias("threshold"), F.col(f"_users{t}").alias("banned_users"),
                                        F.col(f"_kept{t}").alias("accepted_clicks")) for t in thresholds)))
    # Three tables of one row each.
    return (spark.range(1).join(counts).join(users).join(total).select(rows.alias("_r"), "_all")
            .select("_r.*", (F.col("_all") - F.col("_r.accepted_clicks")).alias("dropped_clicks")))


def blacklist_state(seed: DataFrame, bans: DataFrame) -> DataFrame:
    """The durable ban set: seed users first, then the stream's bans."""
    seeds = seed.select("userid", F.lit("seed").alias("source"), F.col("added_at").alias("banned_at"))
    stream = (bans.join(seed.select("userid"), "userid", "left_anti")
              .select("userid", F.lit("stream").alias("source"), F.col("ban_second").alias("banned_at")))
    return seeds.unionByName(stream)


# ---- totals and rankings ---------------------------------------------------------

def count_by(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("click_count"))


def daily_city_ad_clicks(accepted: DataFrame) -> DataFrame:
    return count_by(accepted, "day", "area", "city", "adid")


def user_day_ad_click_counts(accepted: DataFrame) -> DataFrame:
    return count_by(accepted, "userid", "day", "adid")


def daily_area_ad_clicks(city_totals: DataFrame) -> DataFrame:
    """Sum city totals over each area's cities."""
    return (city_totals.groupBy("day", "area", "adid")
            .agg(F.sum("click_count").cast("bigint").alias("click_count")))


def rank_top_ads(area_totals: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_k_per_group(area_totals, ["day", "area"], [F.desc("click_count"), F.asc("adid")], k)
    return ranked.select("day", "area", "adid", "click_count", F.col("rank").cast("int"))


def daily_area_top_ads(city_totals: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` ads per (day, area) from the city totals."""
    return rank_top_ads(daily_area_ad_clicks(city_totals), k)


def top_ads_json(top_ads: DataFrame) -> DataFrame:
    """One row per (day, area): ``day:area`` and ``[{"adid":n},...]`` in rank order."""
    grouped = (top_ads.groupBy("day", "area")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "adid", "click_count"))).alias("_r")))
    return grouped.select(
        "day", "area", F.concat(date_text("day"), F.lit(":"), F.col("area")).alias("day_area"),
        single_key_objects_json("_r", lambda p: p["adid"].cast("string"), "click_count").alias("top_ads"))


def ad_city_share(city_totals: DataFrame) -> DataFrame:
    """Share of each (day, area, ad)'s clicks from its two biggest cities."""
    return share_by_name(city_totals, ["day", "area", "adid"], "city", count_col="click_count")


def hourly_ad_clicks_by_area(accepted: DataFrame) -> DataFrame:
    return count_by(accepted.withColumn("hour", truncate_ts("event_ts", MS_HOUR)), "hour", "area", "adid")


def ad_minute_clicks(accepted: DataFrame) -> DataFrame:
    return count_by(accepted.withColumn("minute", truncate_ts("event_ts", MS_MINUTE)), "adid", "minute")


def ad_trend_panes(accepted: DataFrame, pane_ms: int = PANE_MS) -> DataFrame:
    """Clicks per ad in epoch-aligned panes of ``pane_ms``."""
    return count_by(accepted.withColumn("pane_start", truncate_ts("event_ts", pane_ms)),
                    "adid", "pane_start")


def sliding_window_clicks(panes: DataFrame, window_ms: int = TREND_MS,
                          pane_ms: int = PANE_MS) -> DataFrame:
    """Clicks per ad in every window of ``window_ms`` sliding by ``pane_ms``.

    A pane adds its count to the first window that holds it and takes it away
    after the last, so a running sum over these changes gives every window.
    Stretches of windows between two changes are written out only at the end.
    """
    enters = panes.select("adid", (epoch_ms("pane_start") - (window_ms - pane_ms)).alias("_at"), F.col("click_count").alias("_change"))
    leaves = panes.select("adid", (epoch_ms("pane_start") + pane_ms).alias("_at"), (-F.col("click_count")).alias("_change"))
    changes = enters.unionByName(leaves).groupBy("adid", "_at").agg(F.sum("_change").alias("_change"))
    w = Window.partitionBy("adid").orderBy("_at")
    stretches = changes.select("adid", "_at", F.sum("_change").over(w).cast("bigint").alias("click_count"), F.lead("_at").over(w).alias("_next"))
    starts = F.explode(F.sequence(F.col("_at"), F.col("_next") - pane_ms, F.lit(pane_ms).cast("bigint")))
    return (stretches.where(F.col("click_count") > 0).select("adid", "click_count", starts.alias("_s"))
            .select("adid", F.timestamp_millis("_s").alias("window_start"),
                    F.timestamp_millis(F.col("_s") + window_ms).alias("window_end"), "click_count"))


def default_trend_end(panes: DataFrame, pane_ms: int = PANE_MS) -> Column:
    """End of the pane holding the newest click, as a scalar subquery over panes."""
    newest = panes.agg(F.max(epoch_ms("pane_start")).alias("_m"))
    return newest.select(F.timestamp_millis(F.col("_m") + pane_ms)).scalar()


def in_window_before(end, window_ms: int = TREND_MS) -> Column:
    """True for clicks with event time in ``[end - window, end)``."""
    end_col = F.lit(end).cast("timestamp")
    start_col = F.timestamp_millis(F.unix_millis(end_col) - window_ms)
    return (F.col("event_ts") >= start_col) & (F.col("event_ts") < end_col)


def last_hour_ad_trend(accepted: DataFrame, end=None, window_ms: int = TREND_MS) -> DataFrame:
    """Clicks per ad and minute with event time in ``[end - window, end)``.

    With the default end (a pane edge) and a window that is a whole number of
    panes, the hour is a filter on 20 s pane starts and a sum per minute.
    The panes are aggregated once and checkpointed -- a small table of ads
    times panes -- so the default end and the trend read the same
    materialised panes instead of recomputing the accepted clicks twice.
    An explicit ``end`` filters the clicks themselves, exact for any instant.
    """
    if end is not None:
        return ad_minute_clicks(accepted.where(in_window_before(end, window_ms)))
    checkpoint_root(accepted.sparkSession)
    panes = ad_trend_panes(accepted).checkpoint(eager=True)
    end_col = default_trend_end(panes)
    start_col = F.timestamp_millis(F.unix_millis(end_col) - window_ms)
    if window_ms % PANE_MS:
        return ad_minute_clicks(accepted.where((F.col("event_ts") >= start_col) & (F.col("event_ts") < end_col)))
    in_hour = panes.where((F.col("pane_start") >= start_col) & (F.col("pane_start") < end_col))
    return (in_hour.groupBy("adid", truncate_ts("pane_start", MS_MINUTE).alias("minute"))
            .agg(F.sum("click_count").cast("bigint").alias("click_count")))


def minute_series(trend: DataFrame) -> DataFrame:
    """Each ad's minutes as one series, ascending by full timestamp."""
    return (trend.groupBy("adid")
            .agg(F.array_sort(F.collect_list(F.struct("minute", "click_count"))).alias("series")))


def trend_json(series: DataFrame) -> DataFrame:
    """``[{"HH:mm":n},...]`` per ad, in time order."""
    return series.select("adid", single_key_objects_json(
        "series", lambda p: utc_hh_mm(p["minute"]), "click_count").alias("trend"))


def dashboard_entries(ban_state: DataFrame, counters: DataFrame, city_totals: DataFrame, top_ads: DataFrame,
                      trend: DataFrame) -> DataFrame:
    """The results that dashboards look up by key, as one table of entries."""
    count = F.col("click_count").cast("string")
    parts = {
        "blacklist": ban_state.select("userid"),
        "user:day:adsclick": counters.select("userid", "day", "adid", count.alias("value")),
        "day:area:city:adsCount": city_totals.select("day", "area", "city", "adid", count.alias("value")),
        "area:ads:top3": top_ads_json(top_ads).select("day", "area", F.col("top_ads").alias("value")),
        "dd": trend_json(minute_series(trend)).select("adid", F.col("trend").alias("value")),
    }
    entries = [part.select(F.lit(name).alias("store"), *(
        (F.col(c) if c in part.columns else F.lit(None)).cast(kind).alias(c) for c, kind in DASHBOARD_COLUMNS.items()))
        for name, part in parts.items()]
    return reduce(DataFrame.unionByName, entries)


def ad_reach_growth(accepted: DataFrame) -> DataFrame:
    """Per ad and day with clicks: users new to the ad, users reached so far and clicks so far.

    Clicks are summed per user, ad and day first, so what is compared to find a
    user's first day is at most one row a day.
    """
    days = accepted.groupBy("adid", "userid", "day").agg(F.count(F.lit(1)).alias("_clicks"))
    first_day = F.min("day").over(Window.partitionBy("adid", "userid"))
    daily = (days.withColumn("_first", first_day).groupBy("adid", "day")
             .agg(F.count_if(F.col("day") == F.col("_first")).alias("new_users"), F.sum("_clicks").alias("_clicks")))
    so_far = Window.partitionBy("adid").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("adid", "day", "new_users", F.sum("new_users").over(so_far).alias("reach"),
                        F.sum("_clicks").over(so_far).alias("clicks_to_date"))


def watermarked_city_totals(accepted: DataFrame, lateness_ms: int = 10 * MS_MINUTE) -> DataFrame:
    """Daily per-city totals that drop clicks later than the allowed delay.

    Micro-batches are arrival seconds; a click counts when its event time is
    at least the newest event time of all earlier seconds minus
    ``lateness_ms``.  That running maximum is computed as a distributed prefix
    maximum: per second, then per hour (a tiny table), then within each hour,
    so no window spans the whole stream in one task.
    """
    sec = F.unix_seconds(F.date_trunc("second", "arrival_ts"))
    rows = accepted.withColumn("_sec", sec).withColumn("_ems", epoch_ms("event_ts"))
    per_sec = rows.groupBy("_sec").agg(F.max("_ems").alias("_m")) \
        .withColumn("_hour", F.floor(F.col("_sec") / 3600))
    per_hour = per_sec.groupBy("_hour").agg(F.max("_m").alias("_hm"))
    hours_before = per_hour.select(
        "_hour", F.max("_hm").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prev_hours"))
    in_hour = Window.partitionBy("_hour").orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1)
    marks = (per_sec.withColumn("_prev_in_hour", F.max("_m").over(in_hour))
             .join(hours_before, "_hour")
             .select("_sec", (F.greatest("_prev_hours", "_prev_in_hour") - lateness_ms).alias("_w")))
    counted = rows.join(marks, "_sec").where(F.col("_w").isNull() | (F.col("_ems") >= F.col("_w")))
    return daily_city_ad_clicks(counted)


def cross_day_clicks(clicks: DataFrame) -> DataFrame:
    """Valid clicks per (event day, arrival day)."""
    return (clicks.groupBy(F.col("day").alias("event_day"), utc_day("arrival_ts").alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("click_count")))


# ---- DuckDB statements of the same results -------------------------------------------

def duck_ads_with(threshold: int = BAN_THRESHOLD) -> str:
    """WITH-chain over the view ``ads_log``/``ad_blacklist``: records, clicks, bans, accepted."""
    num = "CASE WHEN regexp_full_match(f[{i}], '-?[0-9]+') THEN TRY_CAST(f[{i}] AS BIGINT) END"
    return f"""WITH records AS (SELECT DISTINCT kafka_partition, kafka_offset, arrival_ts, value FROM ads_log),
split AS (SELECT *, string_split(value, ',') AS f FROM records),
typed AS (SELECT *, {num.format(i=1)} AS ms, {num.format(i=4)} AS uid, {num.format(i=5)} AS ad FROM split),
parsed AS (SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN value = '' THEN 'empty'
                          WHEN len(f) <> 5 THEN 'field_count'
                          WHEN ms IS NULL OR uid IS NULL OR ad IS NULL
                               OR ms NOT BETWEEN -{MAX_EVENT_MS} AND {MAX_EVENT_MS} THEN 'bad_number' END AS reason
           FROM typed),
clicks AS (SELECT kafka_partition, kafka_offset, arrival_ts, epoch_ms(ms) AS event_ts,
                  CAST(epoch_ms(ms) AS DATE) AS day, f[2] AS area, f[3] AS city, uid AS userid,
                  ad AS adid, ms
           FROM parsed WHERE reason IS NULL),
allowed AS (SELECT * FROM clicks WHERE userid NOT IN (SELECT userid FROM ad_blacklist)),
crossings AS (SELECT userid, day, adid, arrival_ts FROM (
                SELECT userid, day, adid, arrival_ts,
                       row_number() OVER (PARTITION BY userid, day, adid ORDER BY arrival_ts) AS rn
                FROM allowed) x WHERE rn = {threshold}),
bans AS (SELECT userid, date_trunc('second', arrival_ts) AS ban_second, day, adid FROM (
           SELECT *, row_number() OVER (PARTITION BY userid ORDER BY arrival_ts, day, adid) AS r
           FROM crossings) y WHERE r = 1),
accepted AS (SELECT a.* FROM allowed a LEFT JOIN bans b ON a.userid = b.userid
             WHERE b.ban_second IS NULL OR date_trunc('second', a.arrival_ts) <= b.ban_second),
city_totals AS (SELECT day, area, city, adid, CAST(count(*) AS BIGINT) AS click_count
                FROM accepted GROUP BY ALL),
area_totals AS (SELECT day, area, adid, CAST(sum(click_count) AS BIGINT) AS click_count
                FROM city_totals GROUP BY ALL),
top_ads AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY day, area
                                           ORDER BY click_count DESC, adid) AS INTEGER) AS rank
                           FROM area_totals) z WHERE rank <= 3),
trend_end AS (SELECT (max(ms) // {PANE_MS} + 1) * {PANE_MS} AS t FROM accepted),
trend AS (SELECT adid, epoch_ms(ms // 60000 * 60000) AS minute, CAST(count(*) AS BIGINT) AS click_count
          FROM accepted, trend_end WHERE ms >= t - {TREND_MS} AND ms < t GROUP BY ALL),
panes AS (SELECT adid, ms // {PANE_MS} * {PANE_MS} AS pane_ms, CAST(count(*) AS BIGINT) AS click_count
          FROM accepted GROUP BY ALL)
"""


_CLICK_COLS = "kafka_partition, kafka_offset, arrival_ts, event_ts, day, area, city, userid, adid"

ADS_LOG_DECODE_SQL = duck_ads_with() + f"SELECT {_CLICK_COLS} FROM clicks"
AD_STREAM_REJECTS_SQL = duck_ads_with() + \
    "SELECT kafka_partition, kafka_offset, arrival_ts, value AS raw_value, reason FROM parsed WHERE reason IS NOT NULL"
BLACKLIST_STREAM_FILTER_SQL = duck_ads_with() + f"SELECT {_CLICK_COLS} FROM allowed"
AD_CLICK_BLACKLIST_SQL = duck_ads_with() + "SELECT userid, ban_second, day, adid FROM bans"
ACCEPTED_AD_CLICKS_SQL = duck_ads_with() + f"SELECT {_CLICK_COLS} FROM accepted"
DAILY_CITY_AD_CLICKS_SQL = duck_ads_with() + "SELECT * FROM city_totals"
USER_DAY_AD_CLICK_COUNTS_SQL = duck_ads_with() + \
    "SELECT userid, day, adid, CAST(count(*) AS BIGINT) AS click_count FROM accepted GROUP BY ALL"
BLACKLIST_FILTERED_CITY_TOTALS_SQL = duck_ads_with() + \
    "SELECT day, area, city, adid, CAST(count(*) AS BIGINT) AS click_count FROM allowed GROUP BY ALL"
DAILY_AREA_AD_CLICKS_SQL = duck_ads_with() + "SELECT * FROM area_totals"
DAILY_AREA_TOP_ADS_SQL = duck_ads_with() + "SELECT day, area, adid, click_count, rank FROM top_ads"
DAILY_AREA_TOP_ADS_JSON_SQL = duck_ads_with() + """SELECT day, area, strftime(day, '%Y-%m-%d') || ':' || area AS day_area,
  '[' || string_agg('{"' || adid || '":' || click_count || '}', ',' ORDER BY rank) || ']' AS top_ads
FROM top_ads GROUP BY day, area"""
AD_MINUTE_CLICKS_SQL = duck_ads_with() + """SELECT adid, epoch_ms(ms // 60000 * 60000) AS minute,
  CAST(count(*) AS BIGINT) AS click_count FROM accepted GROUP BY ALL"""
HOURLY_AD_CLICKS_BY_AREA_SQL = duck_ads_with() + """SELECT epoch_ms(ms // 3600000 * 3600000) AS hour, area, adid,
  CAST(count(*) AS BIGINT) AS click_count FROM accepted GROUP BY ALL"""
LAST_HOUR_AD_TREND_SQL = duck_ads_with() + "SELECT adid, minute, click_count FROM trend"
AD_MINUTE_SERIES_SQL = duck_ads_with() + """SELECT adid,
  list(struct_pack(minute := minute, click_count := click_count) ORDER BY minute) AS series
FROM trend GROUP BY adid"""
AD_TREND_JSON_SQL = duck_ads_with() + """SELECT adid,
  '[' || string_agg('{"' || strftime(minute, '%H:%M') || '":' || click_count || '}', ',' ORDER BY minute) || ']' AS trend
FROM trend GROUP BY adid"""
AD_TREND_PANES_SQL = duck_ads_with() + "SELECT adid, epoch_ms(pane_ms) AS pane_start, click_count FROM panes"
SLIDING_HOUR_AD_CLICKS_SQL = duck_ads_with() + f"""SELECT adid, epoch_ms(pane_ms - k * {PANE_MS}) AS window_start,
  epoch_ms(pane_ms - k * {PANE_MS} + {TREND_MS}) AS window_end, CAST(sum(click_count) AS BIGINT) AS click_count
FROM panes, range(0, {TREND_MS // PANE_MS}) r(k) GROUP BY 1, 2, 3"""
CROSS_DAY_CLICKS_SQL = duck_ads_with() + """SELECT day AS event_day, CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_day,
  CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY ALL"""
BLACKLIST_STATE_TABLE_SQL = duck_ads_with() + """SELECT userid, 'seed' AS source, added_at AS banned_at FROM ad_blacklist
UNION ALL SELECT userid, 'stream', ban_second FROM bans WHERE userid NOT IN (SELECT userid FROM ad_blacklist)"""


def _ad_city_share_sql() -> str:
    from shoplens.operators.areas import duck_share
    return duck_ads_with() + "SELECT day, area, adid, click_count, city_share FROM " + duck_share(
        "city_totals", ["day", "area", "adid"], "city", weight="click_count") + " s"


AD_CITY_SHARE_SQL = _ad_city_share_sql()

DAILY_CITY_AD_CLICKS_WATERMARKED_SQL = duck_ads_with() + """, secs AS (
  SELECT epoch(date_trunc('second', arrival_ts))::BIGINT AS sec, max(ms) AS m FROM accepted GROUP BY 1),
marks AS (SELECT sec, max(m) OVER (ORDER BY sec ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS w
          FROM secs)
SELECT day, area, city, adid, CAST(count(*) AS BIGINT) AS click_count
FROM accepted a JOIN marks k ON epoch(date_trunc('second', a.arrival_ts))::BIGINT = k.sec
WHERE k.w IS NULL OR a.ms >= k.w GROUP BY ALL"""


BAN_THRESHOLD_REVIEW_SQL = " UNION ALL ".join(f"""SELECT * FROM ({duck_ads_with(t)}
SELECT CAST({t} AS INTEGER) AS threshold, (SELECT count(*) FROM bans) AS banned_users, (SELECT count(*) FROM accepted) AS accepted_clicks,
       (SELECT count(*) FROM clicks) - (SELECT count(*) FROM accepted) AS dropped_clicks)""" for t in (10, 20, 50, 100, 200))

AD_CLICK_CITY_HOURLY_SQL = duck_ads_with() + """SELECT epoch_ms(ms // 3600000 * 3600000) AS hour, area, adid, count(*) AS click_count
FROM allowed WHERE epoch_us(arrival_ts) - ms * 1000 <= 3600000000 GROUP BY ALL"""

AD_REACH_GROWTH_SQL = duck_ads_with() + """, firsts AS (SELECT adid, userid, min(day) AS day FROM accepted GROUP BY ALL)
SELECT adid, day, (SELECT count(*) FROM firsts f WHERE f.adid = d.adid AND f.day = d.day) AS new_users,
  (SELECT count(*) FROM firsts f WHERE f.adid = d.adid AND f.day <= d.day) AS reach,
  (SELECT count(*) FROM accepted a WHERE a.adid = d.adid AND a.day <= d.day) AS clicks_to_date
FROM (SELECT DISTINCT adid, day FROM accepted) d"""
