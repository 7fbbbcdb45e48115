"""Keyed result tables: versioned replacement and idempotent upserts.

A plain Parquet folder has no upsert, so a keyed table is a sequence of
immutable versions plus a pointer file naming the live one and the last
update it absorbed.  An update writes a complete new version and then swaps
the pointer; applying the same update id again is a no-op.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.plans.offline import folder_names, read_text, remove_folder, write_text_atomically


def remove_superseded(spark: SparkSession, table_dir: str, own: set[str], live: set[str]) -> None:
    """Remove the folders of ``own``, which this process wrote, that are no longer ``live``."""
    for old in own - live:
        remove_folder(spark, os.path.join(table_dir, old))
        own.remove(old)


class VersionedTable:
    """A table replaced whole per batch; the pointer records the batch absorbed.

    The pointer file lists recent ``version batch`` pairs, newest last, so a
    batch run again after a crash can still read the version from before it.
    Versions that fall off the list are removed if this object wrote them.
    """

    KEEP = 4

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType):
        self.spark, self.dir, self.schema = spark, os.path.join(root, name), schema
        self.own: set[str] = set()

    def _history(self) -> list[tuple[str, int]]:
        text = read_text(self.spark, os.path.join(self.dir, "_CURRENT"))
        if not text:
            return []
        items = text.split()
        return [(items[i], int(items[i + 1])) for i in range(0, len(items), 2)]

    def _pointer(self):
        history = self._history()
        return history[-1] if history else (None, -1)

    def absorbed(self) -> int:
        return self._pointer()[1]

    def _load(self, version: str | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.dir, version))

    def read(self) -> DataFrame:
        return self._load(self._pointer()[0])

    def version_before(self, batch_id: int) -> tuple[str | None, int]:
        """The newest version that absorbed only batches before ``batch_id``."""
        older = [(v, b) for v, b in self._history() if b < batch_id]
        return older[-1] if older else (None, -1)

    def read_before(self, batch_id: int) -> DataFrame:
        return self._load(self.version_before(batch_id)[0])

    def replace(self, df: DataFrame, batch_id: int) -> None:
        version = f"v-{batch_id}-{os.urandom(6).hex()}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("errorifexists").parquet(os.path.join(self.dir, version))
        self.own.add(version)
        history = [(v, b) for v, b in self._history() if b < batch_id][-(self.KEEP - 1):]
        history.append((version, batch_id))
        write_text_atomically(self.spark, os.path.join(self.dir, "_CURRENT"),
                              " ".join(f"{v} {b}" for v, b in history))
        remove_superseded(self.spark, self.dir, self.own, {v for v, _ in history})

    def forget_history(self) -> list[str]:
        """Keep only the newest version; returns older folders that another process wrote, which stay."""
        newest = self._history()[-1:]
        live = {v for v, _ in newest}
        if not live:
            return []
        write_text_atomically(self.spark, os.path.join(self.dir, "_CURRENT"), " ".join(f"{v} {b}" for v, b in newest))
        remove_superseded(self.spark, self.dir, self.own, live)
        return [os.path.join(self.dir, n) for n in folder_names(self.spark, self.dir) if n.startswith("v-") and n not in live]


class DailyTable:
    """A table with a column of days (``day_column``), of which an update rewrites only the days it touches.

    Every day's rows lie in a folder of their own.  The pointer file names the
    folder of each day for the last few updates, newest last, so readers see
    an update whole or not at all, and a batch run again after a crash can
    still read what was there before it.  Folders that no listed update names
    are removed if this object wrote them.
    """

    KEEP = 4

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType, day_column: str = "day"):
        self.spark, self.dir, self.schema, self.day_column = spark, os.path.join(root, name), schema, day_column
        self.own: set[str] = set()

    def _history(self) -> list[dict]:
        return json.loads(read_text(self.spark, os.path.join(self.dir, "_CURRENT")) or "[]")

    def absorbed(self) -> int:
        return max((update["batch"] for update in self._history()), default=-1)

    def day_folders(self, before: int | None = None) -> dict[str, str]:
        """The folder of each day, now or before an update."""
        updates = [u for u in self._history() if before is None or u["batch"] < before]
        return updates[-1]["days"] if updates else {}

    def read(self, days: list[dt.date] | None = None, before: int | None = None) -> DataFrame:
        """All rows, or those of some days."""
        folders = self.day_folders(before)
        wanted = folders if days is None else sorted({str(d) for d in days} & set(folders))
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(os.path.join(self.dir, folders[d]) for d in wanted))

    def replace_days(self, df: DataFrame, days: list[dt.date], batch_id: int) -> None:
        """Put the rows of ``df`` in place of all rows of ``days``, and record the update."""
        version = f"v-{batch_id}-{os.urandom(6).hex()}"
        # The day also stays in the files, so that a day's folder can be read alone.
        (df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], F.col(self.day_column).alias("of"))
         .hint("rebalance", "of").write.partitionBy("of").parquet(os.path.join(self.dir, version)))
        written = {n.removeprefix("of="): f"{version}/{n}"
                   for n in folder_names(self.spark, os.path.join(self.dir, version)) if n.startswith("of=")}
        self.own |= set(written.values())
        history = [u for u in self._history() if u["batch"] < batch_id]
        kept = {d: folder for d, folder in (history[-1]["days"] if history else {}).items() if d not in {str(d) for d in days}}
        history = [*history[-(self.KEEP - 1):], {"batch": batch_id, "days": kept | written}]
        write_text_atomically(self.spark, os.path.join(self.dir, "_CURRENT"), json.dumps(history))
        remove_superseded(self.spark, self.dir, self.own, {folder for u in history for folder in u["days"].values()})

    def forget_history(self) -> list[str]:
        """Keep only the newest folder of each day; returns older ones that another process wrote, which stay."""
        newest = self._history()[-1:]
        if not newest:
            return []
        live = set(newest[0]["days"].values())
        write_text_atomically(self.spark, os.path.join(self.dir, "_CURRENT"), json.dumps(newest))
        remove_superseded(self.spark, self.dir, self.own, live)
        found = [f"{v}/{n}" for v in folder_names(self.spark, self.dir) if v.startswith("v-")
                 for n in folder_names(self.spark, os.path.join(self.dir, v)) if n.startswith("of=")]
        return [os.path.join(self.dir, folder) for folder in found if folder not in live]


def merge_counts(stored: DataFrame, update: DataFrame, keys, count_col: str = "click_count") -> DataFrame:
    """Add ``update`` counts into ``stored`` by key; keys only in ``stored`` keep theirs.

    A union and one grouped sum: both sides shuffle once on the keys, with
    map-side partial sums.
    """
    both = stored.select(*keys, count_col).unionByName(update.select(*keys, count_col))
    return both.groupBy(*keys).agg(F.sum(count_col).cast("bigint").alias(count_col))


def upsert_counts(table: VersionedTable, update: DataFrame, keys, update_id: int,
                  count_col: str = "click_count") -> DataFrame:
    """Merge an update slice into a keyed count table once per ``update_id``."""
    if table.absorbed() < update_id:
        table.replace(merge_counts(table.read(), update, keys, count_col), update_id)
    return table.read()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, max_partitions: int = 1) -> None:
    """Write a result DataFrame to a JDBC table.

    Spark commits each partition in its own transaction, so small report
    results are first coalesced (one partition by default) to land in one
    transaction, as a single batched insert would.  Connection details come
    from the caller; none are built in.
    """
    df.coalesce(max_partitions).write.jdbc(url, table, mode=mode, properties=properties or {})
