"""Offline report jobs that write result tables.

``run_offline_reports`` evaluates every report condition in one pass over the
action log and writes the category, session and page-conversion result
tables.  Each run writes a new version of each table holding this run's rows
for its valid tasks plus the earlier rows of every other task, so rerunning a
task replaces exactly that task's rows (also when its new result is empty)
and leaves other tasks alone.

``replace_table`` writes a complete new version of a table and then moves a
small pointer to it, so readers see the old or the new result, never a mix.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.tasks import COHORT_COLUMNS, bounds_by_day, dated_actions, reports_of
from shoplens.sources.conditions import parse_conditions

RESULT_TABLES = {
    "categories": "category_top10",
    "sessions": "category_top10_session_count",
    "conversion": "page_conversion_rate",
}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file by writing a sibling and renaming it into place.

    The rename replaces the old file in one step (``FileContext`` rename with
    overwrite), so a reader sees the old or the new pointer, never none.
    """
    fs, target = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + "." + uuid.uuid4().hex + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(tmp, target, options)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers pass only ones that they wrote in this run."""
    fs, target = _hadoop_fs(spark, path)
    fs.delete(target, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    fs, target = _hadoop_fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(target)]


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target = _hadoop_fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def replace_table(df: DataFrame, table_dir: str, partition_by=None) -> str:
    """Write ``df`` as a new version under ``table_dir`` and point readers at it.

    Versions are immutable folders ``v-<id>``; the ``_CURRENT`` file names the
    live one and is swapped by rename after the version is complete.
    Returns the version folder.
    """
    spark = df.sparkSession
    version = os.path.join(table_dir, f"v-{uuid.uuid4().hex}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    write_text_atomically(spark, os.path.join(table_dir, "_CURRENT"), os.path.basename(version))
    return version


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live version of a table written by ``replace_table``."""
    current = read_text(spark, os.path.join(table_dir, "_CURRENT"))
    if current is None:
        raise FileNotFoundError(f"no current version under {table_dir}")
    return spark.read.parquet(os.path.join(table_dir, current))


def has_current(spark: SparkSession, table_dir: str) -> bool:
    return read_text(spark, os.path.join(table_dir, "_CURRENT")) is not None


def replace_tasks(rows: DataFrame, task_ids: DataFrame, table_dir: str) -> DataFrame:
    """New table version: earlier rows of other tasks plus ``rows``.

    Result tables are small (top-k rows per task), so carrying the other
    tasks' rows into each version is cheap.  Returns the live table.
    """
    spark = rows.sparkSession
    if has_current(spark, table_dir):
        kept = read_current(spark, table_dir).join(task_ids, "task_id", "left_anti")
        rows = kept.select(*rows.columns).unionByName(rows)
    replace_table(rows, table_dir)
    return read_current(spark, table_dir)


def run_offline_reports(actions: DataFrame, users: DataFrame, conditions: DataFrame,
                        out_dir: str) -> DataFrame:
    """Evaluate every report condition and write the three result tables.

    Returns one row per condition: whether it is valid and the number of
    cohort, category, session and conversion rows written for it.
    """
    spark = actions.sparkSession
    tasks = parse_conditions(conditions).cache()
    # All reports start from these rows, which are de-duplicated once.
    rows = dated_actions(actions, users, COHORT_COLUMNS).persist(StorageLevel.DISK_ONLY)
    bounds = bounds_by_day(actions, tasks).cache()
    reports = reports_of(rows, bounds, tasks)
    valid_ids = tasks.where(F.col("valid")).select("task_id")
    counts = {"cohort": reports["cohort"]}
    for key, name in RESULT_TABLES.items():
        live = replace_tasks(reports[key], valid_ids, os.path.join(out_dir, name))
        counts[key] = (live.join(valid_ids, "task_id", "left_semi")
                       .groupBy("task_id").agg(F.count(F.lit(1)).alias(f"{key}_rows")))
    summary = tasks.select("task_id", "valid")
    for key in ("cohort", "categories", "sessions", "conversion"):
        summary = summary.join(counts[key], "task_id", "left")
    names = {"cohort": "cohort_rows", "categories": "category_rows", "sessions": "session_rows",
             "conversion": "conversion_rows"}
    result = summary.select(
        "task_id", "valid",
        *[F.when(F.col("valid"), F.coalesce(F.col(f"{k}_rows"), F.lit(0))).cast("bigint").alias(v)
          for k, v in names.items()])
    found = result.collect()
    for used in (rows, bounds):
        used.unpersist()
    return spark.createDataFrame(found, result.schema)


AREA_TABLE = "area_click_top10"


def publish_run(reports: dict[str, DataFrame], area_products: DataFrame, run_id: str, out_dir: str) -> DataFrame:
    """Publish one run's reports in the named result tables, and list the rows they hold for it.

    ``reports`` has the keys of ``RESULT_TABLES``.  Their tables keep the rows of
    other runs, and an earlier run of the same id is replaced; the area table,
    which takes no parameters, is replaced whole.  Returns ``table_name``,
    ``item`` (what the row is about) and ``amount`` (its clicks or jumps).
    """
    spark = area_products.sparkSession
    run = spark.range(1).select(F.lit(run_id).alias("task_id"))
    text = lambda *columns: F.concat_ws(":", *(F.col(c).cast("string") for c in columns))
    items = {"categories": (text("category_id"), "click_count"), "sessions": (text("category_id", "session_id"), "click_count"),
             "conversion": (text("page_jump"), "jump_count")}
    listed = []
    for key, name in RESULT_TABLES.items():
        live = replace_tasks(reports[key].select(F.lit(run_id).alias("task_id"), "*"), run, os.path.join(out_dir, name))
        item, amount = items[key]
        listed.append(live.where(F.col("task_id") == run_id).select(F.lit(name).alias("table_name"), item.alias("item"), F.col(amount).alias("amount")))
    area_dir = os.path.join(out_dir, AREA_TABLE)
    replace_table(area_products, area_dir)
    listed.append(read_current(spark, area_dir).select(
        F.lit(AREA_TABLE).alias("table_name"), text("area", "product_id").alias("item"), F.col("click_count").alias("amount")))
    return reduce(DataFrame.unionByName, listed)
