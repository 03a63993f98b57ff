"""Streaming jobs equal their batch counterparts for any split of the logs.

Both logs are copied into chunk files appended one after another, so a file
topic delivers them as separate micro-batches in the chosen order.  Rule
chunks are delivered newest first, so many changes arrive before the rule
that governs them.
"""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimweave.operators import rules as rule_ops
from dimweave.operators import sinks
from dimweave.operators.routing import to_cells
from dimweave.operators.skew import count_by_key
from dimweave.plans import maintenance, sync
from dimweave.sources.tables import read_changes, read_rule_changes, read_rules, read_table
from dimweave.sources import topics
from dimweave.streaming.rule_stream import RuleStateStream
from dimweave.streaming.scans import RunningCount
from dimweave.streaming.sync_stream import StreamingSync


def stage_chunks(frame, out_dir, chunks, newest_first=False):
    """Append ``frame`` to ``out_dir`` as ``chunks`` files split by seq rank."""
    ranked = frame.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy("seq")))
    order = range(chunks, 0, -1) if newest_first else range(1, chunks + 1)
    for c in order:
        ranked.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("append").parquet(out_dir)


def _bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


CELLS = ["sink_table", "row_key", "family", "column", "value", "seq"]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _staged(spark, folder, work, change_chunks=5, rule_chunks=4):
    change_dir, rule_dir = f"{work}/changes", f"{work}/rules"
    stage_chunks(read_changes(spark, folder), change_dir, change_chunks)
    stage_chunks(read_rule_changes(spark, folder), rule_dir, rule_chunks, newest_first=True)
    return change_dir, rule_dir


def _start(spark, job, change_dir, rule_dir, checkpoint, batch_function=None):
    changes = topics.file_topic(spark, change_dir, topics.CHANGE_SCHEMA, max_files_per_trigger=1)
    rules = topics.file_topic(spark, rule_dir, topics.RULE_LOG_SCHEMA, max_files_per_trigger=1)
    query = job.start(changes, rules, checkpoint, batch_function=batch_function)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        pass


def test_stream_equals_batch_with_late_rules(spark, folder, tmp_path):
    work = str(tmp_path)
    change_dir, rule_dir = _staged(spark, folder, work)
    rules = read_rules(spark, folder)
    job = StreamingSync(rules, f"{work}/store", keep_routed=True)
    _start(spark, job, change_dir, rule_dir, f"{work}/checkpoint")
    assert job.store.commits.last(spark) >= 4

    changes, rule_changes = read_changes(spark, folder), read_rule_changes(spark, folder)
    classified = sync.classify(changes, sync.rule_versions(rules, rule_changes))
    assert _bag(job.current_cells(spark), CELLS) == _bag(sync.sync_cells(changes, rules, rule_changes), CELLS)
    assert _bag(job.cells(spark), CELLS) == _bag(to_cells(sync.keyed_rows(classified)), CELLS)
    routed_cols = ["seq", "op", "sink_table", "sink_columns"]
    assert _bag(job.routed(spark), routed_cols) == _bag(sync.routed_rows(classified), routed_cols)
    assert _bag(job.quarantine(spark), ["seq", "reason", "value"]) == _bag(sync.rejects(classified), ["seq", "reason", "value"])

    # Compacting the stored cells gives the same tables, and again changes nothing.
    first = maintenance.compact(spark, job.cell_log(spark), f"{work}/tables")
    compacted = spark.read.parquet(first)
    assert _bag(compacted, CELLS) == _bag(job.current_cells(spark), CELLS)
    assert sinks.latest_complete(spark, f"{work}/tables").endswith(os.path.basename(first))


def test_stream_survives_kills_and_restarts(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    work = str(tmp_path)
    change_dir, rule_dir = _staged(spark, folder, work, change_chunks=6, rule_chunks=3)
    rules = read_rules(spark, folder)
    job = StreamingSync(rules, f"{work}/store")
    checkpoint = f"{work}/checkpoint"

    def killed_mid_batch(frame, batch_id):
        if batch_id == 2:
            frame.where(F.col("kind") == "change").select("seq").count()
            raise RuntimeError("killed")
        job.process_batch(frame, batch_id)

    def stopped_before_commit(frame, batch_id):
        job.process_batch(frame, batch_id)
        if batch_id == 3:
            raise RuntimeError("stopped")

    _start(spark, job, change_dir, rule_dir, checkpoint, killed_mid_batch)
    assert job.store.commits.last(spark) == 1
    _start(spark, job, change_dir, rule_dir, checkpoint, stopped_before_commit)
    _start(spark, job, change_dir, rule_dir, checkpoint)

    changes, rule_changes = read_changes(spark, folder), read_rule_changes(spark, folder)
    assert _bag(job.current_cells(spark), CELLS) == _bag(sync.sync_cells(changes, rules, rule_changes), CELLS)
    classified = sync.classify(changes, sync.rule_versions(rules, rule_changes))
    want = _bag(sync.rejects(classified), ["seq", "reason", "value"])
    assert _bag(job.quarantine(spark), ["seq", "reason", "value"]) == want


def test_rule_state_stream(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    work = str(tmp_path)
    rule_dir = f"{work}/rules"
    stage_chunks(read_rule_changes(spark, folder), rule_dir, 5, newest_first=True)
    fields = rule_ops.RULE_FIELDS + ["seq"]
    for with_snapshot in (False, True):
        job = RuleStateStream(f"{work}/store-{with_snapshot}", read_rules(spark, folder) if with_snapshot else None)
        stream = topics.file_topic(spark, rule_dir, topics.RULE_LOG_SCHEMA, max_files_per_trigger=1)
        job.start(stream, f"{work}/checkpoint-{with_snapshot}").awaitTermination()
        if with_snapshot:
            want = rule_ops.rule_sync(read_rules(spark, folder), read_rule_changes(spark, folder))
        else:
            want = rule_ops.current_rules(read_rule_changes(spark, folder))
        assert _bag(job.current(spark), fields) == _bag(want, fields)


def test_running_count(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    work = str(tmp_path)
    orders = read_table(spark, folder, "regional_orders")
    stage_chunks(orders.withColumn("seq", F.monotonically_increasing_id()), f"{work}/orders", 4)
    job = RunningCount(["region"], f"{work}/store")
    stream = topics.file_topic(
        spark, f"{work}/orders", "userid bigint, order_no string, region string, product_no string, "
        "color_no string, sale_amount decimal(16,2), ts timestamp, seq bigint", max_files_per_trigger=1,
    )
    job.start(stream, f"{work}/checkpoint").awaitTermination()
    got = _bag(job.result(spark, "region string, cnt bigint"), ["region", "cnt"])
    assert got == _bag(count_by_key(orders, ["region"]), ["region", "cnt"])


def test_compaction_is_stable_and_mergeable(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    work = str(tmp_path)
    changes, rule_changes, rules = read_changes(spark, folder), read_rule_changes(spark, folder), read_rules(spark, folder)
    seqs = sorted(r["seq"] for r in changes.select("seq").collect())
    cut = seqs[len(seqs) * 2 // 3]
    early_changes, early_rules = changes.where(F.col("seq") <= cut), rule_changes.where(F.col("seq") <= cut)
    early_changes.coalesce(1).write.parquet(f"{work}/changes")
    early_rules.coalesce(1).write.parquet(f"{work}/rules")
    job = StreamingSync(rules, f"{work}/store")
    _start(spark, job, f"{work}/changes", f"{work}/rules", f"{work}/checkpoint")

    first = maintenance.compact(spark, job.cell_log(spark), f"{work}/tables")
    again = maintenance.compact(spark, maintenance.as_cell_rows(sinks.read_sink_tables(spark, first)), f"{work}/tables")
    assert _bag(sinks.read_sink_tables(spark, first), CELLS) == _bag(sinks.read_sink_tables(spark, again), CELLS)

    versions = rule_ops.rule_intervals(rules, rule_changes)
    later = sync.keyed_rows(sync.classify(changes.where(F.col("seq") > cut), versions))
    maintenance.merge_into(again, later)
    want = sync.sync_cells(changes, rules, rule_changes)
    assert _bag(maintenance.read_merged(spark, again), CELLS) == _bag(want, CELLS)


def test_reads_fold_on_a_compacted_base(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    work = str(tmp_path)
    changes, rule_changes, rules = read_changes(spark, folder), read_rule_changes(spark, folder), read_rules(spark, folder)
    ranked = changes.withColumn("_c", F.ntile(4).over(Window.orderBy("seq")))
    rule_ranked = rule_changes.withColumn("_c", F.ntile(2).over(Window.orderBy("seq")))
    job = StreamingSync(rules, f"{work}/store")

    def deliver(frame, name, chunk):
        frame.where(F.col("_c") == chunk).drop("_c").coalesce(1).write.mode("append").parquet(f"{work}/{name}")

    def run_and_check(delivered_changes, delivered_rules):
        _start(spark, job, f"{work}/changes", f"{work}/rules", f"{work}/checkpoint")
        sent = ranked.where(F.col("_c").isin(delivered_changes)).drop("_c")
        sent_rules = rule_ranked.where(F.col("_c").isin(delivered_rules)).drop("_c")
        assert _bag(job.current_cells(spark), CELLS) == _bag(sync.sync_cells(sent, rules, sent_rules), CELLS)

    # Newer rules first, with the first half of the changes; then compact.
    deliver(ranked, "changes", 1)
    deliver(ranked, "changes", 2)
    deliver(rule_ranked, "rules", 2)
    run_and_check([1, 2], [2])
    base = job.compact(spark)
    assert base is not None and job._usable_base(spark)[1] == base
    # Later changes fold on top of the base.
    deliver(ranked, "changes", 3)
    deliver(ranked, "changes", 4)
    run_and_check([1, 2, 3, 4], [2])
    assert job._usable_base(spark) is not None
    # Older rules arrive last: their spans reach into the base, so reads fold the whole log.
    deliver(rule_ranked, "rules", 1)
    run_and_check([1, 2, 3, 4], [1, 2])
    assert job._usable_base(spark) is None
