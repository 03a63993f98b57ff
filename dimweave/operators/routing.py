"""Routing changes to rules, pruning payloads, keying rows and unpivoting cells.

The routing join pairs every change with at most one rule version: the one
whose seq interval holds the change's seq.  Rule
data is small and bounded by the number of rule edits, so it is broadcast;
the size is checked first and a plain join (which adaptive execution can
split when one table is hot) is used beyond the limit.  Changes are never
shuffled by table name, which would put a hot table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimweave.operators.rules import RULE_FIELDS

# Largest rule side that is broadcast to every task.
BROADCAST_RULE_LIMIT = 200_000

ROUTED_COLUMNS = ["seq", "op", "data", *RULE_FIELDS]


def rule_side(rules: DataFrame, limit: int = BROADCAST_RULE_LIMIT) -> DataFrame:
    """``rules`` hinted for broadcast when it has at most ``limit`` rows."""
    return F.broadcast(rules) if rules.count() <= limit else rules


def in_force(seq: Column) -> Column:
    """The rule version's interval holds ``seq``: ``valid_from < seq < valid_to``."""
    return (F.col("valid_from").isNull() | (F.col("valid_from") < seq)) & (
        F.col("valid_to").isNull() | (seq < F.col("valid_to"))
    )


def attach_rule(parsed: DataFrame, versions: DataFrame) -> DataFrame:
    """Left-join each parsed change to the rule version in force at its seq.

    Only rows flagged ``valid`` can match; at most one version does, since a
    table's intervals do not overlap.  The rule side is broadcast after a size
    check, so changes are never shuffled by table name.
    """
    cond = (
        F.col("valid")
        & (F.col("table") == F.col("source_table"))
        & in_force(F.col("seq"))
    )
    return parsed.join(rule_side(versions), cond, "left")


def listed_columns(sink_columns: Column) -> Column:
    """Items of a column list split on commas, exact and untrimmed; empties dropped."""
    return F.filter(F.split(sink_columns, ","), lambda x: x != "")


def prune(data: Column, sink_columns: Column) -> Column:
    """Payload entries whose key is exactly a listed column."""
    cols = listed_columns(sink_columns)
    return F.map_filter(data, lambda k, v: F.array_contains(cols, k))


def row_key(data: Column, key_column: Column) -> Column:
    """The row key: the payload value of the rule's key column, as text."""
    return F.try_element_at(data, key_column)


def has_key(key: Column) -> Column:
    return key.isNotNull() & (key != "")


def first_family(sink_family: Column) -> Column:
    """The column family written to: the first comma item of the rule's families."""
    return F.element_at(F.split(sink_family, ","), 1)


def to_cells(keyed: DataFrame, distinct: bool = True) -> DataFrame:
    """One text cell per non-null payload entry of each keyed upsert.

    ``keyed`` has ``seq, op, sink_table, sink_family, row_key, data`` (pruned).
    The key column is a cell too.  With ``distinct`` copies of a message
    (same seq) yield their cells once.
    """
    upserts = keyed.where(F.col("op") != "delete")
    if distinct:
        upserts = upserts.dropDuplicates(["seq"])
    cells = upserts.select(
        "sink_table",
        "row_key",
        first_family(F.col("sink_family")).alias("family"),
        F.explode("data").alias("column", "value"),
        "seq",
    )
    return cells.where(F.col("value").isNotNull()).select(
        "sink_table", "row_key", "family", "column", "value", "seq"
    )
