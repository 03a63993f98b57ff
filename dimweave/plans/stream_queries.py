"""Streaming jobs over a folder of tables, run until their input is drained.

Each job reads the folder's tables as file topics, runs one streaming query
with its checkpoint under a fresh folder below ``spark.checkpoint.dir`` and
returns what the query stored, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dimweave.session import new_work_dir
from dimweave.sources.tables import read_rules
from dimweave.sources import topics
from dimweave.streaming.rule_stream import RuleStateStream
from dimweave.streaming.scans import RunningCount, read_sunk, sink_to_files
from dimweave.streaming.sync_stream import StreamingSync

ORDER_LINE_SCHEMA = (
    "userid bigint, order_no string, region string, product_no string, color_no string, "
    "sale_amount decimal(16,2), ts timestamp"
)


# A long backlog is read in micro-batches of so many files of each log.
FILES_PER_TRIGGER = 64


def run_sync_stream(
    spark: SparkSession,
    change_folder: str,
    rule_folder: str,
    dim_rules: DataFrame,
    work: str,
    change_name: str | None = "db_changes",
    rule_name: str | None = "rule_changes",
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    **options,
) -> StreamingSync:
    """Run the continuous sync over file topics until both are drained."""
    job = StreamingSync(dim_rules, os.path.join(work, "store"), **options)
    changes = topics.file_topic(spark, change_folder, topics.CHANGE_SCHEMA, change_name, max_files_per_trigger)
    rules = topics.file_topic(spark, rule_folder, topics.RULE_LOG_SCHEMA, rule_name, max_files_per_trigger)
    job.start(changes, rules, os.path.join(work, "checkpoint")).awaitTermination()
    return job


def _synced(spark: SparkSession, folder: str, name: str, **options) -> StreamingSync:
    work = new_work_dir(spark, name)
    return run_sync_stream(spark, folder, folder, read_rules(spark, folder), work, **options)


def dimension_sync_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _synced(spark, folder, "dimension_sync_stream").current_cells(spark)


def dimension_sync_managed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sync with sink tables created, dropped and recreated as rules change; the stored tables."""
    job = _synced(spark, folder, "dimension_sync_managed_stream", manage_tables=True)
    job.compact(spark)
    return job.compacted_cells(spark)


def route_as_of_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _synced(spark, folder, "route_as_of_stream", keep_routed=True).routed(spark)


def to_cells_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _synced(spark, folder, "to_cells_stream").cells(spark)


def reject_changes_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _synced(spark, folder, "reject_changes_stream").quarantine(spark)


def compact_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the stored cells of a streaming sync into one current copy."""
    work = new_work_dir(spark, "compact_cells")
    job = run_sync_stream(spark, folder, folder, read_rules(spark, folder), work)
    job.compact(spark)
    return job.compacted_cells(spark)


def _rule_state(spark: SparkSession, folder: str, name: str, with_snapshot: bool) -> DataFrame:
    work = new_work_dir(spark, name)
    job = RuleStateStream(os.path.join(work, "store"), read_rules(spark, folder) if with_snapshot else None)
    stream = topics.file_topic(spark, folder, topics.RULE_LOG_SCHEMA, "rule_changes")
    job.start(stream, os.path.join(work, "checkpoint")).awaitTermination()
    return job.current(spark)


def current_rules_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_state(spark, folder, "current_rules_stream", with_snapshot=False)


def rule_sync_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_state(spark, folder, "rule_sync_stream", with_snapshot=True)


def count_by_key_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "count_by_key_stream")
    job = RunningCount(["region"], os.path.join(work, "store"))
    stream = topics.file_topic(spark, folder, ORDER_LINE_SCHEMA, "regional_orders")
    job.start(stream, os.path.join(work, "checkpoint")).awaitTermination()
    return job.result(spark, "region string, cnt bigint")


def replay_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the topic from its earliest position, unchanged."""
    work = new_work_dir(spark, "replay_scan")
    stream = topics.file_topic(spark, folder, topics.CHANGE_SCHEMA, "db_changes")
    out = os.path.join(work, "messages")
    sink_to_files(stream, out, os.path.join(work, "checkpoint")).awaitTermination()
    return read_sunk(spark, out, topics.CHANGE_SCHEMA)


def stream_scan_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that arrive after the job started; none when nothing new does."""
    work = new_work_dir(spark, "stream_scan_latest")
    stream = topics.from_latest(
        spark, folder, topics.CHANGE_SCHEMA, os.path.join(work, "start"), "db_changes"
    )
    out = os.path.join(work, "messages")
    sink_to_files(stream, out, os.path.join(work, "checkpoint")).awaitTermination()
    return read_sunk(spark, out, topics.CHANGE_SCHEMA)
