"""What late rules cost: changes that were routed one way first and another way later.

A rule message has a position in the log, which decides what is right, and a
time of arrival, which decides what the sync could know.  The messages of a
table, a row for each edit of its rule, are kept in one array by position; the
rule in force at a change is the last one before it, and the one that the sync
used first is the last of those that had arrived.  So changes are neither
shuffled nor copied to find both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.operators import rules as rule_ops
from dimweave.operators.routing import rule_side
from dimweave.operators.rules import RULE_FIELDS, VERSION_OPS
from dimweave.plans import sync
from dimweave.sources.tables import read_changes, read_rule_changes, read_rules, read_table


def rule_timelines(dim_rules: DataFrame, rule_changes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``(source_table, messages)``: all rule messages of a table by position, start-up rules first.

    ``arrivals``: ``(seq, arrived_ts)``, the earliest counts; what has none was there from the start.
    """
    first = arrivals.groupBy("seq").agg(F.min("arrived_ts").alias("arrived_ts"))
    log = rule_ops.snapshot_then_changes(dim_rules, rule_changes).join(first, "seq", "left")
    route = F.when(F.col("op").isin(VERSION_OPS), F.struct(*RULE_FIELDS[1:]))
    message = F.struct("seq", "arrived_ts", "sink_table", route.alias("route"), (F.col("op") == "d").alias("dropped"))
    return log.groupBy("source_table").agg(F.array_sort(F.collect_list(message)).alias("messages"))


def _last(messages: Column) -> Column:
    return F.get(messages, F.size(messages) - 1)


def late_rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that had to be routed again because their rule arrived after them, per rule message."""
    timelines = rule_timelines(
        read_rules(spark, folder), read_rule_changes(spark, folder), read_table(spark, folder, "rule_arrivals")
    )
    parsed = sync.parse_log(read_changes(spark, folder), carry=("kafka_ts",)).where("valid")
    changes = parsed.select("seq", "kafka_ts", F.col("table").alias("source_table"))
    routed = changes.join(rule_side(timelines), "source_table")
    before = F.filter("messages", lambda m: m.seq.isNull() | (m.seq < F.col("seq")))
    known = F.filter("_before", lambda m: m.arrived_ts.isNull() | (m.arrived_ts <= F.col("kafka_ts")))
    routed = routed.withColumn("_before", before).withColumn("right", _last(F.col("_before"))).withColumn("first", _last(known))
    moved = routed.where(~F.col("right.route").eqNullSafe(F.col("first.route")))
    moved = moved.select("source_table", "right", F.col("first.route").isNull().alias("dropped"), "seq")
    name = F.when(~F.col("right.dropped"), F.col("right.sink_table"))
    # Copies of a message count once.
    return moved.groupBy(
        "source_table", F.col("right.seq").alias("valid_from"), name.alias("sink_table"), F.col("right.arrived_ts").alias("arrived_ts")
    ).agg(
        F.count_distinct("seq").alias("changes"),
        F.count_distinct(F.when(F.col("dropped"), F.col("seq"))).alias("dropped_first"),
    )
