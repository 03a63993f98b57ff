"""Plan shape: one parse per message, broadcast routing, pushed filters."""

import re

import pytest
from pyspark.sql import functions as F

from dimweave.operators import sinks
from dimweave.operators.changes import spread
from dimweave.plans import queries, sync
from dimweave.sources.tables import read_changes, read_rule_changes, read_rules


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sync_parses_once_and_broadcasts_rules(spark, sf001):
    changes, rules, rule_changes = read_changes(spark, sf001), read_rules(spark, sf001), read_rule_changes(spark, sf001)
    plan = plan_text(sync.sync_cells(changes, rules, rule_changes))
    assert plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_fold_aggregates_partially(spark, sf001):
    changes, rules, rule_changes = read_changes(spark, sf001), read_rules(spark, sf001), read_rule_changes(spark, sf001)
    plan = plan_text(sync.sync_cells(changes, rules, rule_changes))
    # A partial and a final aggregate around the shuffle on the cell key.
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2
    assert "hashpartitioning(sink_table" in plan


@pytest.mark.parametrize(
    "query",
    [queries.upsert_cells, queries.upsert_cells_keep_empty, queries.dimension_rows, queries.dimension_table_stats,
     queries.dimension_changes_since],
)
def test_the_log_decides_how_many_tasks_merge_its_cells(spark, sf001, query):
    exchanges = re.findall(r"Exchange hashpartitioning\(sink_table.*", plan_text(query(spark, sf001)))
    of_cells = [line for line in exchanges if "column#" in line or "row_key#" in line]
    assert sum("REPARTITION_BY_NUM" in line for line in of_cells) == 2


def test_as_of_filter_reaches_the_scan(spark, sf001):
    changes = read_changes(spark, sf001)
    at = queries.midpoint_seq(changes)
    plan = plan_text(sync.parse_log(changes.where(F.col("seq") <= at)))
    assert "PushedFilters: [IsNotNull(seq), LessThanOrEqual(seq," in plan


def test_audit_reads_only_needed_columns(spark, sf001):
    plan = plan_text(queries.sync_audit(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,value:binary>" in plan
    assert "kafka_ts" not in plan.split("ReadSchema: struct<seq:bigint,value:binary>")[0].split("Scan parquet")[-1]


def test_one_sink_table_reads_one_partition(spark, sf001, tmp_path):
    changes, rules, rule_changes = read_changes(spark, sf001), read_rules(spark, sf001), read_rule_changes(spark, sf001)
    store = sync.run_sync(spark, changes, rules, rule_changes, str(tmp_path / "store"))
    plan = plan_text(sinks.read_sink_table(spark, store.tables, "dim_brand"))
    assert "PartitionFilters: [isnotnull(sink_table" in plan and "dim_brand" in plan


def test_large_partitions_are_spread_so_that_a_task_gets_a_bounded_number_of_messages(spark):
    log = spark.range(5000).withColumnRenamed("id", "seq").repartition(8)
    parts = spread(log, per_task=100)
    sizes = [len(part) for part in parts.rdd.glom().collect()]
    assert len(sizes) == 50 and sum(sizes) == 5000 and max(sizes) < 200
    assert spread(log, per_task=1000).rdd.getNumPartitions() == 8


def test_rows_of_one_partition_are_spread_although_there_are_enough_partitions(spark):
    log = spark.range(0, 5000, numPartitions=50).where("id < 100").withColumnRenamed("id", "seq")
    sizes = [len(part) for part in spread(log, per_task=100).rdd.glom().collect()]
    assert sum(sizes) == 100 and max(sizes) < 50
