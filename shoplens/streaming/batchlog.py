"""Per-batch delta tables with idempotent writes.

A ``BatchLog`` is a Parquet table partitioned by ``batch_id``.  Writing batch
``b`` replaces exactly partition ``batch_id=b`` (dynamic partition
overwrite), so a batch that is run again after a failure replaces its own
earlier, possibly partial, output.  Every write carries one marker row, so
the partition is replaced even when the batch has no data rows.  Batch ``b``
reads only partitions ``< b``, so its own earlier attempt never leaks into
its inputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.plans.offline import remove_folder

MARKER = "_marker"


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType):
        self.spark = spark
        self.path = os.path.join(root, name)
        self.schema = schema
        self.own: set[int] = set()

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf).exists(p)

    def write(self, df: DataFrame, batch_id: int) -> None:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        data = df.select(*cols, F.lit(False).alias(MARKER))
        marker = self.spark.range(1).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields],
            F.lit(True).alias(MARKER))
        (data.unionByName(marker).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))
        self.own.add(batch_id)

    def remove_own(self, upto: int) -> None:
        """Remove the batches up to ``upto`` that this object wrote."""
        for batch_id in [b for b in self.own if b <= upto]:
            remove_folder(self.spark, os.path.join(self.path, f"batch_id={batch_id}"))
            self.own.remove(batch_id)

    def _all(self) -> DataFrame | None:
        if not self._exists():
            return None
        # A declared schema spares reading every file footer to infer one.
        full = T.StructType([*self.schema.fields, T.StructField(MARKER, T.BooleanType()),
                             T.StructField("batch_id", T.LongType())])
        return self.spark.read.schema(full).parquet(self.path)

    def between(self, after: int, before: int | None = None) -> DataFrame:
        """Rows written by batches after ``after`` and before ``before``."""
        df = self._all()
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        wanted = ~F.col(MARKER) & (F.col("batch_id") > after)
        if before is not None:
            wanted &= F.col("batch_id") < before
        return df.where(wanted).select(*[f.name for f in self.schema.fields])

    def upto(self, batch_id: int | None = None) -> DataFrame:
        """Rows written by batches ``<= batch_id`` (all batches when None)."""
        df = self._all()
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        if batch_id is not None:
            df = df.where(F.col("batch_id") <= batch_id)
        return df.where(~F.col(MARKER)).select(*[f.name for f in self.schema.fields])

    def only(self, batch_id: int) -> DataFrame:
        """Rows written by batch ``batch_id`` alone."""
        df = self._all()
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        return (df.where((F.col("batch_id") == batch_id) & ~F.col(MARKER))
                .select(*[f.name for f in self.schema.fields]))
