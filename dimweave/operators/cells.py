"""Cell operators: upsert merges, row deletes, wide forms and reports.

A dimension row is a set of text cells.  An upsert writes each non-null (and,
by default, non-empty) payload value as a cell and leaves other cells alone;
a delete removes the whole row.  So a cell's current value is its
highest-seq write after the row's last delete.  The fold that applies both
lives in ``plans.sync`` (``fold_exploded``); the operators here reduce
cells with partial (map-side) aggregation and never group a key's history
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["sink_table", "row_key", "family", "column", "value", "seq"]
ROW_KEY = ["sink_table", "row_key"]


def largest_per_cell(rows: DataFrame, values: dict[str, Column], tasks: int | None = None) -> DataFrame:
    """The largest of each of ``values`` per (sink_table, row_key, column).

    A task sorts the rows it gets in memory, so a large log needs more tasks
    than the session may have shuffle partitions: ``tasks`` sets their number.
    Each cell's rows are then reduced in shares, by a hash of their seq, before
    they meet, so a row that changes all the time is spread as well.
    """
    cell = [*ROW_KEY, "column"]
    largest = [F.max(value).alias(name) for name, value in values.items()]
    if tasks is None:
        return rows.groupBy(*cell).agg(*largest)
    share = F.pmod(F.xxhash64("seq"), F.lit(tasks))
    shares = rows.withColumn("_share", share).repartition(tasks, *cell, "_share")
    reduced = shares.groupBy(*cell, "_share").agg(*largest)
    return reduced.repartition(tasks, *ROW_KEY).groupBy(*cell).agg(*(F.max(name).alias(name) for name in values))


def latest_cells(cells: DataFrame, skip_empty: bool = True, tasks: int | None = None) -> DataFrame:
    """Highest-seq value per (sink_table, row_key, column), deletes ignored.

    With ``skip_empty`` an empty string never overwrites; otherwise only
    nulls (which form no cells) leave the old value.
    """
    if skip_empty:
        cells = cells.where(F.col("value") != "")
    latest = largest_per_cell(cells, {"w": F.struct("seq", "value", "family")}, tasks)
    return latest.select(
        "sink_table", "row_key", F.col("w.family").alias("family"), "column",
        F.col("w.value").alias("value"), F.col("w.seq").alias("seq"),
    )


def upsert_cells(cells: DataFrame, skip_empty: bool = True, tasks: int | None = None) -> DataFrame:
    """Merge upserts cell by cell, in ``tasks`` tasks if given; deletes play no part."""
    return latest_cells(cells, skip_empty, tasks).select(*CELL_COLUMNS)


def delete_rows(keyed: DataFrame) -> DataFrame:
    """Per deleted row: its last delete and whether a later write recreated it.

    ``keyed``: ``(seq, op, sink_table, row_key)``.
    """
    per_row = keyed.groupBy(*ROW_KEY).agg(
        F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("last_delete_seq"),
        F.max(F.when(F.col("op") != "delete", F.col("seq"))).alias("last_write_seq"),
    )
    return per_row.where(F.col("last_delete_seq").isNotNull()).select(
        *ROW_KEY,
        "last_delete_seq",
        F.coalesce(F.col("last_write_seq") > F.col("last_delete_seq"), F.lit(False)).alias("recreated"),
    )


def changes_since(latest: DataFrame, after_seq: int) -> DataFrame:
    """Change feed of the dimension tables after a log position.

    ``latest``: current cells and last deletes (``plans.sync.latest_rows``).  A row
    whose last delete is after ``after_seq`` gets a ``delete`` entry at that
    seq; every current cell written after ``after_seq`` is an ``upsert``.
    Applying the entries in seq order to the tables as they stood at
    ``after_seq`` gives the current tables.
    """
    return latest.where(F.col("seq") > F.lit(after_seq)).select(
        "sink_table",
        "row_key",
        F.when(F.col("is_delete"), "delete").otherwise("upsert").alias("change"),
        "family",
        "column",
        "value",
        "seq",
    )


def dimension_rows(current: DataFrame) -> DataFrame:
    """One row per stored (sink_table, row_key) with its cells as a map."""
    return current.groupBy(*ROW_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("cells")
    )


def dimension_table_stats(current: DataFrame) -> DataFrame:
    """Rows, cells and last writing seq per sink table."""
    return current.groupBy("sink_table").agg(
        F.count_distinct("row_key").alias("rows"),
        F.count(F.lit(1)).alias("cells"),
        F.max("seq").alias("max_seq"),
    )


# Plain decimal literal: optional sign, digits, optional point and digits.
_PLAIN_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def wide_view(current: DataFrame, sink_table: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Typed wide form of one sink table: one row per key, one column per field.

    ``columns`` lists ``(name, spark_type)``.  Pivoting happens per key after
    the fold, so a key contributes at most one row per listed column.
    """
    names = [n for n, _ in columns]
    cells = current.where(F.col("sink_table") == sink_table)
    listed = F.when(F.col("column").isin(names), F.struct("column", "value"))
    rows = cells.groupBy("row_key").agg(F.map_from_entries(F.collect_list(listed)).alias("cells"))
    out = [F.col("row_key")]
    for name, type_name in columns:
        raw = F.try_element_at(F.col("cells"), F.lit(name))
        out.append(typed(raw, type_name).alias(name))
    return rows.select(*out)


def typed(raw, type_name: str):
    """Cast a stored text cell for a wide view.

    Numbers accept plain literals only (no exponent), round half up to the
    type's scale and become null when out of range; timestamps parse
    ``yyyy-MM-dd HH:mm:ss`` as UTC.
    """
    if type_name == "string":
        return raw
    if type_name == "timestamp":
        # Text is UTC wall-clock time, whatever the session time zone is.
        return F.try_to_timestamp(F.concat(raw, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    plain = raw.rlike(_PLAIN_NUMBER)
    if type_name.startswith("decimal"):
        value = raw.try_cast(type_name)
    else:
        value = raw.try_cast("decimal(38,0)").try_cast(type_name)
    return F.when(plain, value)
