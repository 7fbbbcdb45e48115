"""Streaming sources of ad-click records.

Both return the topic's shape: ``kafka_partition, kafka_offset, arrival_ts,
value``.  The Kafka reader needs the Spark Kafka connector on the classpath;
the file reader replays stored records (one Parquet file per trigger keeps
arrival order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import ADS_LOG


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str,
                  starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """Subscribe to a topic of ``event_ms,area,city,userid,adid`` text records."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("value"))


def replay_records(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Replay stored records from a folder of Parquet files, oldest file first.

    The folder may be partitioned by ``kafka_partition``.
    """
    return (spark.readStream.schema(ADS_LOG).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path).select(*ADS_LOG.names))
