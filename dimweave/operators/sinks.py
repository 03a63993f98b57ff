"""Stored dimension tables and their table catalog.

Every sink table is one partition directory ``sink_table=<name>`` of a store,
written in one pass for all tables, so one table reads alone by name.  A
store is written once, to a new folder, and marked complete last; a new run
or a compaction writes another folder, and readers switch to it then.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimweave.operators.cells import CELL_COLUMNS

CELL_SCHEMA = T.StructType(
    [
        T.StructField("sink_table", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)
# Marker written last; readers trust a store only once it exists.
COMPLETE_MARKER = "_COMPLETE"


def write_sink_tables(cells: DataFrame, root: str, tables: DataFrame | None = None) -> None:
    """Write cells to the new folder ``root``, each sink table as its own partition directory.

    The rows are rebalanced by sink table first: adaptive execution then packs
    small tables into few tasks and splits large ones, so each gets a few
    evenly sized files instead of one per fold task.  The sink tables listed
    in ``tables`` exist even without cells, through a row without a key.
    """
    rows = cells.select(*CELL_COLUMNS)
    if tables is not None:
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in CELL_SCHEMA.fields[1:]]
        rows = rows.unionByName(tables.select("sink_table", *nothing).distinct())
    (
        rows.hint("rebalance", "sink_table")
        .sortWithinPartitions("sink_table", "row_key", "column")
        .write.partitionBy("sink_table")
        .parquet(root)
    )


def read_sink_tables(spark: SparkSession, root: str) -> DataFrame:
    """All stored sink tables read back together as cells."""
    rows = spark.read.schema(CELL_SCHEMA).parquet(root)
    return rows.where(F.col("row_key").isNotNull()).select(*CELL_COLUMNS)


def read_sink_table(spark: SparkSession, root: str, sink_table: str) -> DataFrame:
    """One stored sink table by name; partition pruning skips the others."""
    return read_sink_tables(spark, root).where(F.col("sink_table") == sink_table)


def mark_complete(spark: SparkSession, root: str) -> None:
    """Write the completion marker of a store through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(root, COMPLETE_MARKER))
    fs = path.getFileSystem(conf)
    fs.create(path, True).close()


def is_complete(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(root, COMPLETE_MARKER))
    return bool(path.getFileSystem(conf).exists(path))


def new_folder(root: str) -> str:
    """A new folder name below ``root`` for one write of a store; later ones sort higher."""
    return os.path.join(root, f"store-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def latest_complete(spark: SparkSession, root: str) -> str | None:
    """Of the complete stores below ``root``, the one begun last."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    markers = jvm.org.apache.hadoop.fs.Path(root, f"store-*/{COMPLETE_MARKER}")
    found = markers.getFileSystem(conf).globStatus(markers) or []
    return max((status.getPath().getParent().toString() for status in found), default=None)


def write_version(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Write ``rows`` as the next version of the table below ``root`` and read it back."""
    target = new_folder(root)
    rows.write.parquet(target)
    mark_complete(spark, target)
    return spark.read.parquet(target)


CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("sink_table", T.StringType()),
        T.StructField("live", T.BooleanType()),
        T.StructField("reset_seq", T.LongType()),
        T.StructField("families", T.ArrayType(T.StringType())),
        T.StructField("last_seq", T.LongType()),
    ]
)


def table_catalog(actions: DataFrame, name_pattern: str) -> DataFrame:
    """Apply table actions in seq order and give each sink table's final state.

    ``actions``: ``(seq, op, sink_table, action, families)`` with start-up
    rows at null seq.  ``create_if_absent`` makes a table live and leaves its
    cells; ``drop`` ends it and empties it; ``recreate`` empties it and makes
    it live again.  Names that are not plain identifiers are refused: their
    actions are not applied.  ``reset_seq`` is the last drop or recreate;
    cells written before it are gone.
    """
    valid = actions.where(F.col("sink_table").rlike(name_pattern))
    order = F.coalesce(F.col("seq"), F.lit(-(2**63)))
    last = valid.groupBy("sink_table").agg(
        F.max_by(F.struct("action", "families", "seq"), order).alias("last"),
        F.max(F.when(F.col("action").isin("drop", "recreate"), F.col("seq"))).alias("reset_seq"),
        F.max_by(F.col("families"), F.when(F.col("action") != "drop", order)).alias("families"),
    )
    return last.select(
        "sink_table",
        (F.col("last.action") != "drop").alias("live"),
        "reset_seq",
        "families",
        F.col("last.seq").alias("last_seq"),
    )


def write_catalog(catalog: DataFrame, root: str) -> None:
    catalog.coalesce(1).write.mode("overwrite").parquet(root)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(root)


def register_tables(spark: SparkSession, tables_root: str, catalog: DataFrame, name_pattern: str) -> list[str]:
    """Expose each live sink table as a temporary view named after it.

    The catalog has one row per sink table, so only table names reach the
    driver; each view reads its own partition of the store.  Names that do
    not match ``name_pattern`` are left out.
    """
    listed = catalog.where(F.col("sink_table").rlike(name_pattern)).select("sink_table", "live").collect()
    for row in listed:
        if row["live"]:
            read_sink_table(spark, tables_root, row["sink_table"]).createOrReplaceTempView(row["sink_table"])
        else:
            spark.catalog.dropTempView(row["sink_table"])
    return [row["sink_table"] for row in listed if row["live"]]
