"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import work_dir

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"
# A file is held in memory up to this size before it is written, by every task at once.
ROW_GROUP_BYTES = 16 << 20


def write_rows(df: DataFrame, path: str) -> None:
    """Write Parquet files, with few texts at a time on their way to Python and back.

    Spark's own batches are up to 64 MB, which every task holds several times:
    as columns that grow by doubling, as they are sent, and in the worker.
    """
    conf = df.sparkSession.conf
    before = conf.get(BATCH_LIMIT, None)
    conf.set(BATCH_LIMIT, BATCH_BYTES)
    try:
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        if before is None:
            conf.unset(BATCH_LIMIT)
        else:
            conf.set(BATCH_LIMIT, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared work folder and read again.

    What follows starts from the files: nothing before them is computed twice, a
    lost executor takes none of them along, and numbers given to rows stay.
    """
    path = work_dir(df.sparkSession, name, fresh=True)
    write_rows(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
