"""Copies of source tables that change while they are read.

A table is read in chunks of keys, each between two log positions.  A chunk
shows its rows as they stood at some unknown position in between, so every
logged change after the first of the two is applied on top.  A change replaces
its row whole, so applying one that the chunk already shows does no harm.  Any
chunks, read in any order at any positions, give the tables that a replay of
the whole log gives, and the log is needed only from the first read on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key columns of tables that don't use ``id``.
KEY_COLUMNS = {"dict_code": "dic_code"}


def row_changes(parsed: DataFrame) -> DataFrame:
    """``(table, row_key, seq, data)`` for each row that a valid change writes or, with null data, removes.

    ``parsed``: ``plans.sync.parse_log`` rows.  An update that moves a row to
    another key also removes the old one.  Changes without a key are left out.
    """
    name = F.lit("id")
    for table, column in KEY_COLUMNS.items():
        name = F.when(F.col("table") == table, column).otherwise(name)
    key, old = F.try_element_at("data", name), F.try_element_at("old", name)
    moved = (F.col("type") == "update") & (old != "") & (old != key)
    gone = F.lit(None).cast("map<string,string>")
    rows = F.array(
        F.struct(key.alias("row_key"), F.when(F.col("type") != "delete", F.col("data")).alias("data")),
        F.struct(F.when(moved & (key != ""), old).alias("row_key"), gone.alias("data")),
    )
    return parsed.where("valid").select("table", "seq", F.inline(rows)).where("row_key != ''")


def last_rows(changes: DataFrame) -> DataFrame:
    """``(table, row_key, data)`` of the rows that exist after all ``changes``; a busy row is reduced early."""
    last = changes.groupBy("table", "row_key").agg(F.max_by(F.struct("data"), "seq").alias("last"))
    return last.select("table", "row_key", "last.data").where("data IS NOT NULL")


def chunk_of(chunks: int) -> Column:
    """The chunk of a row key, where a table is read in ``chunks`` of about equal size."""
    return F.pmod(F.xxhash64("row_key"), F.lit(chunks)).cast("int")


def reconcile(rows: DataFrame, reads: DataFrame, changes: DataFrame) -> DataFrame:
    """The tables' current rows, from chunks and the changes made since each one's read began.

    ``rows``: ``(table, chunk, row_key, data)`` as read; ``reads``: ``(table,
    chunk, low)`` with the log position before each read (one row a chunk);
    ``changes``: ``row_changes`` with their ``chunk``.
    """
    reads = F.broadcast(reads)
    since = changes.join(reads, ["table", "chunk"]).where("seq > low").select("table", "row_key", "seq", "data")
    read = rows.join(reads, ["table", "chunk"]).select("table", "row_key", F.col("low").alias("seq"), "data")
    return last_rows(read.unionByName(since))
