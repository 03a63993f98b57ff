"""Upkeep of stored dimension tables: compaction and incremental merges.

Both rely on the fold being associative: stored current cells are rows like
any other, so folding them together with later cells and deletes gives what a
full replay would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.operators import sinks
from dimweave.operators.cells import CELL_COLUMNS
from dimweave.operators.changes import tasks_for
from dimweave.plans import sync
from dimweave.streaming.store import path_exists

MERGED_SCHEMA = (
    "row_key string, family string, seq bigint, is_delete boolean, column string, value string, "
    "sink_table string"
)


def as_cell_rows(current: DataFrame) -> DataFrame:
    """Stored current cells as exploded rows, ready to fold with later rows."""
    return current.select(
        "sink_table", "row_key", "family", "seq", F.lit(False).alias("is_delete"), "column", "value"
    )


def compact(spark: SparkSession, cell_log: DataFrame, root: str, skip_empty: bool = True) -> str:
    """Fold a cell log into one current copy per sink table in a new folder.

    Returns the folder.  The copy is marked complete only after every table
    is written, so readers switch to it (``sinks.latest_complete``) only then;
    the folder it replaces is left for its owner to retire.
    """
    target = sinks.new_folder(root)
    tasks = tasks_for(cell_log, sync.CELLS_PER_TASK)
    sinks.write_sink_tables(sync.fold_exploded(cell_log, skip_empty, tasks=tasks), target)
    sinks.mark_complete(spark, target)
    return target


def _merged_root(tables_root: str) -> str:
    return f"{tables_root.rstrip('/')}-merged"


def merge_into(tables_root: str, later_keyed: DataFrame, skip_empty: bool = True, tasks: int | None = None) -> None:
    """Merge keyed changes into stored sink tables.

    ``later_keyed`` holds keyed changes logged after the store was written.
    They are reduced to the latest cells and deletes of the rows they touch,
    which are added to the affected tables beside the stored cells; no stored
    cell is read or rewritten.  ``read_merged`` folds them in, and ``compact``
    makes a plain copy of the result.  A repeated merge changes nothing.
    ``tasks``: see ``operators.cells.largest_per_cell``.
    """
    rows = sync.latest_rows(sync.explode_keyed(later_keyed), skip_empty, tasks=tasks)
    rows.write.mode("append").partitionBy("sink_table").parquet(_merged_root(tables_root))


def read_merged(spark: SparkSession, tables_root: str, skip_empty: bool = True) -> DataFrame:
    """The cells of stored sink tables with all merges applied; only rows that a merge touched are folded."""
    stored = sinks.read_sink_tables(spark, tables_root)
    if not path_exists(spark, _merged_root(tables_root)):
        return stored
    later = spark.read.schema(MERGED_SCHEMA).parquet(_merged_root(tables_root))
    merged = sync.latest_onto(as_cell_rows(stored), later, skip_empty)
    return merged.where(~F.col("is_delete")).select(*CELL_COLUMNS)
