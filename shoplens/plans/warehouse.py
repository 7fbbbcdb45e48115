"""Warehouse loads: the typed action table and the managed dimension tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import action_kind, id_list
from shoplens.functions.timecols import parse_utc_seconds
from shoplens.operators.actions import KIND_COLUMNS, distinct_actions
from shoplens.plans.offline import has_current, read_current, replace_table
from shoplens.schemas import CITY_INFO, PRODUCT_INFO, TYPED_ACTION, USER_INFO
from shoplens.sources.tables import bind_schema

LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def load_day():
    """The load day as a date; null unless the text is exactly ``yyyy-MM-dd``."""
    return F.when(F.length("date") == 10, F.try_to_date("date", "yyyy-MM-dd"))


def _typed_columns():
    click_cat = F.when(F.col("click_category_id") != -1, F.col("click_category_id"))
    click_prod = F.when(F.col("click_product_id") != -1, F.col("click_product_id"))
    return {
        "action_seq": F.col("action_seq"),
        "date": load_day(),
        "user_id": F.col("user_id"),
        "session_id": F.col("session_id"),
        "page_id": F.col("page_id"),
        "action_time": parse_utc_seconds("action_time"),
        "kind": action_kind(click_cat, "order_category_ids", "pay_category_ids", "search_keyword"),
        "search_keyword": F.col("search_keyword"),
        "click_category_id": click_cat,
        "click_product_id": click_prod,
        **{c: id_list(c) for c in LIST_COLUMNS},
        "city_id": F.col("city_id"),
    }


def type_actions(raw: DataFrame) -> DataFrame:
    """Distinct raw actions converted to the typed schema, with a ``_bad`` flag.

    ``_bad`` marks rows whose date or action time cannot be parsed.
    """
    rows = raw.distinct()
    typed = rows.select(*[c.alias(n) for n, c in _typed_columns().items()])
    bad = F.col("date").isNull() | F.col("action_time").isNull()
    return bind_schema(typed, TYPED_ACTION).withColumn("_bad", bad)


def typed_actions(raw: DataFrame) -> DataFrame:
    """Rows that type cleanly, in the declared typed schema."""
    return type_actions(raw).where(~F.col("_bad")).drop("_bad")


def typed_view(raw: DataFrame, *columns: str) -> DataFrame:
    """Some columns of ``typed_actions``, reading and de-duplicating no others."""
    rows = distinct_actions(raw, ["date", "action_time", *KIND_COLUMNS, *(c for c in columns if c != "kind")])
    typed = _typed_columns()
    return (rows.where(load_day().isNotNull() & parse_utc_seconds("action_time").isNotNull())
            .select(*(typed[c].alias(c) for c in columns)))


def quarantined_actions(raw: DataFrame) -> DataFrame:
    """Raw rows whose date or action time does not parse, as they arrived."""
    return raw.distinct().where(load_day().isNull() | parse_utc_seconds("action_time").isNull())


def quarantine_days(raw: DataFrame, days, quarantine_dir: str) -> None:
    """Replace the quarantined rows of the load days ``days`` (all if None), and those without a valid day."""
    bad = quarantined_actions(raw)
    if days is not None:
        spark = raw.sparkSession
        chosen = load_day().isNull() | F.col("date").isin([str(d) for d in days])
        bad = bad.where(chosen)
        if has_current(spark, quarantine_dir):
            bad = read_current(spark, quarantine_dir).where(~chosen).unionByName(bad)
    replace_table(bad, quarantine_dir)


def load_actions(raw: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the typed table partitioned by ``date`` and the quarantine.

    Each load writes a complete new version and then switches readers to it,
    so a reload of the same input leaves the same table and readers never see
    a partial load.  Returns the live typed table.
    """
    spark = raw.sparkSession
    replace_table(typed_actions(raw), table_dir, partition_by=["date"])
    replace_table(quarantined_actions(raw), quarantine_dir)
    return read_typed(spark, table_dir)


def read_typed(spark, table_dir: str) -> DataFrame:
    return bind_schema(read_current(spark, table_dir), TYPED_ACTION)


def read_days(spark, table_dir: str) -> DataFrame:
    """The live rows of a typed table written by ``write_days``."""
    live = read_current(spark, os.path.join(table_dir, "days")).collect()  # one row per day
    folders = [os.path.join(table_dir, f"load={r.load}", f"date={r.date}") for r in live]
    if not folders:
        return spark.createDataFrame([], TYPED_ACTION)
    return bind_schema(spark.read.option("basePath", table_dir).parquet(*folders), TYPED_ACTION)


def write_days(typed: DataFrame, table_dir: str, days=None) -> DataFrame:
    """Replace the load days ``days`` of a typed table (all if None) with the rows of ``typed``.

    The rows go to a folder of their own; then a small table that names the live
    folder of each day is swapped as a whole.  Readers see all chosen days old or
    all new, other days keep their files, and a chosen day without rows is gone.
    Superseded folders stay for readers that still use them.
    """
    spark = typed.sparkSession
    load = f"v-{uuid.uuid4().hex}"
    folder = os.path.join(table_dir, f"load={load}")
    typed.hint("rebalance", "date").write.partitionBy("date").parquet(folder)
    written = (spark.read.schema(TYPED_ACTION).parquet(folder).select(F.col("date").cast("string")).distinct()
               .withColumn("load", F.lit(load)))
    live = os.path.join(table_dir, "days")
    if days is not None and has_current(spark, live):
        others = read_current(spark, live).where(~F.col("date").isin([str(d) for d in days]))
        written = others.select("date", "load").unionByName(written)
    replace_table(written.coalesce(1), live)
    return read_days(spark, table_dir)


def reload_days(raw: DataFrame, days, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Rebuild just the load days ``days`` of a typed table from the raw rows.

    Rows of these days whose time does not parse go to the quarantine in place
    of the days' earlier ones, as do all rows whose date does not parse.
    """
    quarantine_days(raw, days, quarantine_dir)
    chosen = raw.where(F.col("date").isin([str(d) for d in days]))
    return write_days(typed_actions(chosen), table_dir, days)


def clean_actions(raw: DataFrame) -> DataFrame:
    """Distinct raw actions whose date and action time parse, raw columns kept."""
    return raw.distinct().where(load_day().isNotNull() & parse_utc_seconds("action_time").isNotNull())


def write_clean_days(raw: DataFrame, table_dir: str, quarantine_dir: str, days=None) -> None:
    """Write (or rewrite the given load days of) the clean action table.

    The clean table keeps the raw columns, holds each action once and is
    partitioned by load day, so reports read it without a de-duplication
    shuffle and cohort date bounds prune partitions.  Days are replaced with
    dynamic partition overwrite.  Rows whose date or time does not parse go to
    the quarantine.
    """
    quarantine_days(raw, days, quarantine_dir)
    rows = raw if days is None else raw.where(F.col("date").isin([str(d) for d in days]))
    (clean_actions(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(table_dir))


DIMENSIONS = {"user_info": USER_INFO, "city_info": CITY_INFO, "product_info": PRODUCT_INFO}


def refresh_dimensions(sources: dict[str, DataFrame], warehouse_dir: str) -> DataFrame:
    """Replace each managed dimension table with its source's distinct rows.

    Values are written unchanged under the declared schema; each table is
    swapped in whole.  Returns ``(table_name, row_count)`` per table.
    """
    spark = next(iter(sources.values())).sparkSession
    rows = []
    for name, df in sources.items():
        table_dir = os.path.join(warehouse_dir, name)
        replace_table(bind_schema(df, DIMENSIONS[name]).distinct(), table_dir)
        rows.append((name, read_current(spark, table_dir).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
