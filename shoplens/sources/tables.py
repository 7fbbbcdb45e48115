"""Catalog scans bound to the declared schemas.

Each table is a Parquet dataset ``<base_dir>/<name>.parquet``.  Reading goes
through a ``select`` of casts rather than an RDD conversion, so column pruning
and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import RAW_TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def bind_schema(df: DataFrame, schema) -> DataFrame:
    """Project ``df`` onto ``schema`` by name, casting where types differ."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table and bind it to its declared schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    schema = RAW_TABLES.get(name)
    return bind_schema(df, schema) if schema is not None else df


def actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_visit_action")


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_info")


def cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "city_info")


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_info")


def ads_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ads_log")


def ad_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_blacklist")


def report_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_conditions")


def clean_actions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read a clean action table written by ``plans.warehouse.write_clean_days``.

    ``action_seq`` is marked unique and ``date`` marked as ISO text, which
    lets the operators skip de-duplication and filter load days on the
    partition column.
    """
    from shoplens.operators.actions import ISO_DATE_MARK, UNIQUE_MARK
    df = spark.read.schema(RAW_TABLES["user_visit_action"]).parquet(table_dir)
    return df.select(*[F.col(c).alias(c, metadata={UNIQUE_MARK: True}) if c == "action_seq"
                       else F.col(c).alias(c, metadata={ISO_DATE_MARK: True}) if c == "date"
                       else F.col(c) for c in df.columns]).select(*RAW_TABLES["user_visit_action"].fieldNames())
