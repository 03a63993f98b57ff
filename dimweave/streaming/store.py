"""Per-micro-batch partitions of a streaming store.

Each micro-batch writes its rows to partition ``batch_id=<id>`` of every
store table with dynamic overwrite, so a batch replayed after a failure
replaces its own partition and never duplicates rows.  A batch is visible
to readers only after its commit row is written, which happens last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(conf).exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_partition(frame: DataFrame, root: str, batch_id: int) -> None:
    """Replace partition ``batch_id`` of the table at ``root`` with ``frame``."""
    (
        frame.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(root)
    )


def read_table(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All partitions of a store table; empty with ``schema`` when never written."""
    full = f"{schema}, batch_id bigint"
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def read_before(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (partition pruned)."""
    return read_table(spark, root, schema).where(F.col("batch_id") < F.lit(batch_id))


class BatchCommits:
    """Commit rows of a store: one per finished micro-batch."""

    def __init__(self, root: str):
        self.root = os.path.join(root, "commits")

    def commit(
        self, spark: SparkSession, batch_id: int, min_seq: int | None = None, max_seq: int | None = None
    ) -> None:
        """Mark ``batch_id`` done; the change seqs that it stored run from ``min_seq`` to ``max_seq``."""
        bounds = [F.lit(seq).cast("bigint").alias(name) for name, seq in (("min_seq", min_seq), ("max_seq", max_seq))]
        write_partition(spark.range(1).select(F.lit(True).alias("done"), *bounds), self.root, batch_id)

    def batches_within(self, spark: SparkSession, lo: int, hi: int | None, before: int) -> DataFrame:
        """Committed batches before ``before`` that stored a change above ``lo`` and, if given, below ``hi``."""
        frame = spark.read.schema("min_seq bigint, max_seq bigint, batch_id bigint").parquet(self.root)
        reaching = (F.col("batch_id") < F.lit(before)) & (F.col("max_seq") > F.lit(lo))
        if hi is not None:
            reaching &= F.coalesce(F.col("min_seq") < F.lit(hi), F.lit(True))
        return frame.where(reaching).select("batch_id")

    def last(self, spark: SparkSession, before: int | None = None) -> int | None:
        """Highest committed batch id (below ``before``); batches run in order, so all up to it are done."""
        if not path_exists(spark, self.root):
            return None
        frame = spark.read.schema("done boolean, max_seq bigint, batch_id bigint").parquet(self.root)
        if before is not None:
            frame = frame.where(F.col("batch_id") < F.lit(before))
        return frame.agg(F.max("batch_id").alias("m")).first()["m"]

    def max_seq(self, spark: SparkSession, upto: int) -> int | None:
        """Highest change seq that the batches up to ``upto`` stored."""
        frame = spark.read.schema("done boolean, max_seq bigint, batch_id bigint").parquet(self.root)
        return frame.where(F.col("batch_id") <= F.lit(upto)).agg(F.max("max_seq").alias("m")).first()["m"]

    def visible(self, spark: SparkSession, frame: DataFrame) -> DataFrame:
        """Rows of ``frame`` written by committed batches."""
        last = self.last(spark)
        if last is None:
            return frame.where(F.lit(False))
        return frame.where(F.col("batch_id") <= F.lit(last))
