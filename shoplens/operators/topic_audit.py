"""How complete the ad-click topic is: lost, redelivered, re-sent and malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import int_div
from shoplens.operators.ads import distinct_records, duck_ads_with, parse_records

# Offsets are put in order in blocks of this many.
BLOCK = 1_000_000


def topic_audit(ads_log: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per topic partition with its record counts and gaps in its offsets.

    A partition's offsets are ordered block by block and the blocks joined up at
    their ends, so a busy partition is spread over many tasks.  Of the records
    with one value all but the earliest are re-sent; so a partition's re-sent
    records are its valid ones less the values that were first seen in it.
    """
    records = parse_records(distinct_records(ads_log)).withColumn("block", int_div(F.col("kafka_offset"), F.lit(block)))
    before = F.lag("kafka_offset").over(Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset"))
    blocks = records.withColumn("skips", F.col("kafka_offset") - before > 1).groupBy("kafka_partition", "block").agg(
        F.count(F.lit(1)).alias("records"), F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"),
        F.count_if("skips").alias("gaps"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    last_before = F.lag("last").over(Window.partitionBy("kafka_partition").orderBy("block"))
    partitions = blocks.withColumn("skips", F.col("first") - last_before > 1).groupBy("kafka_partition").agg(
        F.sum("records").alias("records"), F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
        (F.sum("gaps") + F.count_if("skips")).alias("gaps"), F.sum("rejected").alias("rejected"))
    earliest = F.min(F.struct("arrival_ts", "kafka_partition", "kafka_offset"))
    values = (records.where(F.col("reason").isNull()).groupBy("value").agg(earliest.alias("first"))
              .groupBy(F.col("first.kafka_partition").alias("kafka_partition")).agg(F.count(F.lit(1)).alias("new_values")))
    delivered = ads_log.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("delivered"))
    return partitions.join(delivered, "kafka_partition").join(values, "kafka_partition", "left").select(
        "kafka_partition", "records", (F.col("delivered") - F.col("records")).alias("redelivered"), "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"), "gaps", "rejected",
        (F.col("records") - F.col("rejected") - F.coalesce("new_values", F.lit(0))).alias("resent"))


# ---- DuckDB statement of the same result ----------------------------------------------

TOPIC_AUDIT_SQL = duck_ads_with() + """, marked AS (
  SELECT *, kafka_offset - lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS step,
         row_number() OVER (PARTITION BY value, reason IS NULL ORDER BY arrival_ts, kafka_partition, kafka_offset) AS nth
  FROM parsed)
SELECT kafka_partition, count(*) AS records,
  (SELECT count(*) FROM ads_log l WHERE l.kafka_partition = m.kafka_partition) - count(*) AS redelivered,
  min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
  coalesce(sum(step - 1), 0)::BIGINT AS missing, count(*) FILTER (WHERE step > 1) AS gaps,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, count(*) FILTER (WHERE reason IS NULL AND nth > 1) AS resent
FROM marked m GROUP BY kafka_partition"""
