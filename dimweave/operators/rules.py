"""Routing rules: the start-up table, its change log and the rule in force.

A rule maps a source table of the shop database to a dimension (sink) table,
the columns to keep, the column family and the column holding the row key.
The rule table changes while the sync runs; its change log shares ``seq``
numbering with the data change log, so "the rule in force at seq s" is exact.

Rule data is metadata: a few rows per source table.  It is still handled as
DataFrames so that nothing passes through the driver; the routing join
broadcasts it only after checking its size (see ``routing.rule_side``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULE_FIELDS = ["source_table", "sink_table", "sink_family", "sink_columns", "sink_row_key"]

_RULE_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in RULE_FIELDS])
RULE_CHANGE_TYPE = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField("before", _RULE_TYPE),
        T.StructField("after", _RULE_TYPE),
    ]
)

# Ops that put a rule version in force: snapshot read, create, update.
VERSION_OPS = ["r", "c", "u"]

# Sink names reach paths and table names, so they must be plain identifiers.
SINK_NAME_PATTERN = r"\A[a-z][a-z0-9_]*\z"


def rule_snapshot(dim_rules: DataFrame) -> DataFrame:
    """The rule table bound to rule records by column name; other columns ignored."""
    return dim_rules.select(*[F.col(f).cast("string").alias(f) for f in RULE_FIELDS])


def parse_rule_changes(rule_changes: DataFrame) -> DataFrame:
    """Rule change messages as ``(seq, op, <rule fields>)``.

    The fields come from ``before`` for a delete and from ``after`` otherwise.
    """
    msg = F.from_json(F.col("value"), RULE_CHANGE_TYPE)
    parsed = rule_changes.where(F.col("value").isNotNull()).select("seq", msg.alias("m"))
    image = F.when(F.col("m.op") == "d", F.col("m.before")).otherwise(F.col("m.after"))
    return parsed.select(
        "seq",
        F.col("m.op").alias("op"),
        *[image.getField(f).alias(f) for f in RULE_FIELDS],
    )


def rule_messages(rule_changes: DataFrame) -> DataFrame:
    """Distinct rule messages: one row per ``seq``, copies collapsed.

    ``source_table`` is the table the message names (``before`` for deletes).
    """
    return parse_rule_changes(rule_changes).dropDuplicates(["seq"])


def snapshot_then_changes(dim_rules: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """One rule log: the snapshot as ``op='r'`` reads with null seq, then changes."""
    snap = rule_snapshot(dim_rules).select(
        F.lit(None).cast("bigint").alias("seq"), F.lit("r").alias("op"), *RULE_FIELDS
    )
    log = rule_messages(rule_changes).select("seq", "op", *RULE_FIELDS)
    return snap.unionByName(log).orderBy(F.col("seq").asc_nulls_first())


def _latest_per_table(messages: DataFrame) -> DataFrame:
    """The highest-seq message per named source table."""
    latest = messages.groupBy("source_table").agg(
        F.max_by(F.struct("op", *RULE_FIELDS[1:], "seq"), F.col("seq")).alias("m")
    )
    return latest.select("source_table", "m.*")


def current_rules(rule_changes: DataFrame) -> DataFrame:
    """Rule state from the change log alone; a delete removes the table's rule."""
    latest = _latest_per_table(rule_messages(rule_changes))
    return latest.where(F.col("op") != "d").select(*RULE_FIELDS, "seq")


def rules_with_fallback(
    dim_rules: DataFrame, rule_changes: DataFrame, before_seq: int | None = None
) -> DataFrame:
    """Rules in force just before ``before_seq`` (all changes when None).

    A table's latest rule message decides; a delete hides the snapshot row
    too.  Tables never named by a message keep their start-up row, flagged
    ``from_snapshot`` with a null ``seq``.
    """
    msgs = rule_messages(rule_changes)
    if before_seq is not None:
        msgs = msgs.where(F.col("seq") < F.lit(before_seq))
    latest = _latest_per_table(msgs)
    snap = rule_snapshot(dim_rules)
    from_log = latest.where(F.col("op") != "d").select(
        *RULE_FIELDS, "seq", F.lit(False).alias("from_snapshot")
    )
    from_snap = snap.join(latest.select("source_table"), "source_table", "left_anti").select(
        *RULE_FIELDS, F.lit(None).cast("bigint").alias("seq"), F.lit(True).alias("from_snapshot")
    )
    return from_log.unionByName(from_snap)


def rule_sync(dim_rules: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Current rule table after the start-up snapshot and the whole change log."""
    return rules_with_fallback(dim_rules, rule_changes).drop("from_snapshot")


def rule_intervals(dim_rules: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Every rule version with the seq interval it governs.

    A change at seq ``s`` is governed by the version of its table with
    ``valid_from < s`` (or null) and ``s < valid_to`` (or null).  Snapshot rows
    have a null ``valid_from``; each version ends at the next message naming
    the same table, a delete included.
    """
    msgs = rule_messages(rule_changes)
    by_table = Window.partitionBy("source_table").orderBy("seq")
    from_log = (
        msgs.withColumn("valid_to", F.lead("seq").over(by_table))
        .where(F.col("op").isin(VERSION_OPS))
        .select(*RULE_FIELDS, F.col("seq").alias("valid_from"), "valid_to")
    )
    first_msg = msgs.groupBy("source_table").agg(F.min("seq").alias("valid_to"))
    from_snap = rule_snapshot(dim_rules).join(first_msg, "source_table", "left").select(
        *RULE_FIELDS, F.lit(None).cast("bigint").alias("valid_from"), "valid_to"
    )
    return from_log.unionByName(from_snap)


def column_items(sink_columns):
    """Items of a comma-separated column list, exact and untrimmed."""
    return F.split(sink_columns, ",")


def validate_rules(dim_rules: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Rule versions whose fields would misroute changes or fail writes."""
    versions = rule_intervals(dim_rules, rule_changes)
    items = column_items(F.col("sink_columns"))
    checks = [
        ("untrimmed_column", F.exists(items, lambda x: x.rlike(r"^\s|\s$"))),
        ("empty_column", F.exists(items, lambda x: x == "")),
        ("key_not_listed", ~F.coalesce(F.array_contains(items, F.col("sink_row_key")), F.lit(False))),
        ("several_families", F.col("sink_family").contains(",")),
        ("bad_sink_name", ~F.col("sink_table").rlike(SINK_NAME_PATTERN)),
        (
            "missing_field",
            F.exists(
                F.array(*[F.col(f) for f in RULE_FIELDS]),
                lambda x: x.isNull() | (x == ""),
            ),
        ),
    ]
    flagged = F.array(
        *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    )
    issues = F.array_sort(F.array_distinct(F.filter(flagged, lambda x: x.isNotNull())))
    return (
        versions.select("source_table", F.col("valid_from").alias("seq"), issues.alias("issues"))
        .where(F.size("issues") > 0)
    )


def table_lifecycle(dim_rules: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Table actions the rule log demands, one per rule version source.

    ``d`` drops ``before.sink_table``; ``r`` and ``c`` create
    ``after.sink_table`` when absent; any other op drops and recreates it.
    """
    snap = rule_snapshot(dim_rules).select(
        F.lit(None).cast("bigint").alias("seq"), F.lit("r").alias("op"), *RULE_FIELDS
    )
    log = rule_messages(rule_changes).select("seq", "op", *RULE_FIELDS)
    action = (
        F.when(F.col("op") == "d", F.lit("drop"))
        .when(F.col("op").isin("r", "c"), F.lit("create_if_absent"))
        .otherwise(F.lit("recreate"))
    )
    families = F.filter(F.split(F.col("sink_family"), ","), lambda x: x != "")
    return snap.unionByName(log).select(
        "seq",
        "op",
        "sink_table",
        action.alias("action"),
        F.when(F.col("op") == "d", F.lit(None)).otherwise(families).alias("families"),
    )
