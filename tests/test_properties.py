"""Property tests over random change logs.

The logs are made up for the tests: a few keys of one table with updates,
deletes, nulls, empty strings, quoted keys and copies of messages, in random
order.  Each log is synced by Spark and checked against the sequential
replay; a random split point checks that merging later changes into stored
cells equals a full run.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimweave.operators import skew
from dimweave.plans import maintenance, sync

from tests.model import replay

RULE = {"source_table": "item", "sink_table": "dim_item", "sink_family": "info", "sink_columns": "id,a,b", "sink_row_key": "id", "remark": None}
RULE_SCHEMA = "source_table string, sink_table string, sink_family string, sink_columns string, sink_row_key string, remark string"
CELLS = ["sink_table", "row_key", "family", "column", "value", "seq"]

values = st.sampled_from([None, "", "x", "y", " z", 1, "1", 2.50, True, {"k": [1, 2.0]}])
keys = st.sampled_from([1, "1", 2, "2 ", 3, None, ""])
events = st.lists(
    st.tuples(
        st.sampled_from(["insert", "update", "delete", "bootstrap-insert", "insert"]),
        keys,
        values,
        values,
        st.booleans(),
    ),
    min_size=1,
    max_size=25,
)


def _log(spark, draws, order):
    rows = []
    for seq, (op, key, a, b, copy) in zip(order, draws):
        data = {"id": key, "a": a, "b": b, "extra": "dropped"}
        text = json.dumps({"database": "shop", "table": "item", "type": op, "data": data})
        rows.append({"seq": seq, "value": text.encode()})
        if copy:
            rows.append({"seq": seq, "value": text.encode()})
    frame = spark.createDataFrame([(r["seq"], None, r["value"]) for r in rows], "seq bigint, kafka_ts timestamp, value binary")
    return rows, frame


def _cells(df):
    return {tuple(r) for r in df.select(*CELLS).collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(draws=events, data=st.data())
def test_sync_equals_replay_and_merge(spark, tmp_path_factory, draws, data):
    order = data.draw(st.permutations(list(range(10, 10 + len(draws)))))
    rows, frame = _log(spark, draws, order)
    rules = spark.createDataFrame([tuple(RULE.values())], RULE_SCHEMA)
    for skip_empty in (True, False):
        want, _, _ = replay(rows, [RULE], None, skip_empty=skip_empty)
        assert _cells(sync.sync_cells(frame, rules, None, skip_empty=skip_empty)) == want
    cut = data.draw(st.integers(min_value=9, max_value=10 + len(draws)))
    root = str(tmp_path_factory.mktemp("merge"))
    store = sync.run_sync(spark, frame.where(F.col("seq") <= cut), rules, None, f"{root}/store")
    later = sync.classify(frame.where(F.col("seq") > cut), sync.static_versions(rules))
    maintenance.merge_into(store.tables, sync.keyed_rows(later))
    want, _, _ = replay(rows, [RULE], None)
    assert _cells(maintenance.read_merged(spark, store.tables)) == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    keys=st.lists(st.sampled_from(["east", "East", "east ", "north", "northeast", None]), min_size=1, max_size=60),
    buckets=st.integers(min_value=1, max_value=9),
)
def test_salted_count_equals_plain(spark, keys, buckets):
    frame = spark.createDataFrame([(i % 3, k) for i, k in enumerate(keys)], "id bigint, region string")
    plain = {tuple(r) for r in skew.count_by_key(frame, ["region"]).collect()}
    salted = {tuple(r) for r in skew.salted_count(frame, ["region"], ["id"], buckets).collect()}
    assert plain == salted
    assert sum(c for _, c in salted) == len(keys)


def _rule_msg(op, columns, sink="dim_item"):
    rule = {"source_table": "item", "sink_table": sink, "sink_family": "info", "sink_columns": columns, "sink_row_key": "id"}
    return {"op": op, "before": rule if op in ("u", "d") else None, "after": None if op == "d" else rule}


rule_events = st.lists(
    st.tuples(
        st.sampled_from(["c", "u", "d", "r"]),
        st.sampled_from(["id,a", "id,b", "id,a,b", "a,b", "id"]),
        st.sampled_from(["dim_item", "dim_item_v2"]),
    ),
    min_size=1,
    max_size=4,
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(draws=events, rules_drawn=rule_events, data=st.data())
def test_stream_with_random_rules_and_splits(spark, tmp_path_factory, draws, rules_drawn, data):
    from dimweave.sources import topics
    from dimweave.streaming.sync_stream import StreamingSync

    seqs = data.draw(st.permutations(list(range(10, 10 + len(draws) + len(rules_drawn)))))
    change_seqs, rule_seqs = seqs[: len(draws)], seqs[len(draws):]
    rows, _ = _log(spark, draws, change_seqs)
    rule_rows = [
        {"seq": s, "value": json.dumps(_rule_msg(op, cols, sink))} for s, (op, cols, sink) in zip(rule_seqs, rules_drawn)
    ]
    rule_rows.append(dict(rule_rows[0]))
    rule_rows.append({"seq": 1000, "value": None})
    want, want_rejects, _ = replay(rows, [RULE], rule_rows)

    root = str(tmp_path_factory.mktemp("stream"))
    chunks = data.draw(st.integers(min_value=1, max_value=4))
    order = data.draw(st.permutations(list(range(chunks))))
    change_frame = spark.createDataFrame([(r["seq"], None, r["value"]) for r in rows], topics.CHANGE_SCHEMA)
    rule_frame = spark.createDataFrame([(r["seq"], r["value"]) for r in rule_rows], topics.RULE_LOG_SCHEMA)
    for frame, name in ((change_frame, "changes"), (rule_frame, "rules")):
        tagged = frame.withColumn("_c", F.pmod(F.xxhash64("seq"), F.lit(chunks)))
        for c in order:
            tagged.where(F.col("_c") == c).drop("_c").coalesce(1).write.mode("append").parquet(f"{root}/{name}")
    rules = spark.createDataFrame([tuple(RULE.values())], RULE_SCHEMA)
    job = StreamingSync(rules, f"{root}/store")
    job.start(
        topics.file_topic(spark, f"{root}/changes", topics.CHANGE_SCHEMA, max_files_per_trigger=1),
        topics.file_topic(spark, f"{root}/rules", topics.RULE_LOG_SCHEMA, max_files_per_trigger=1),
        f"{root}/checkpoint",
    ).awaitTermination()
    assert _cells(job.current_cells(spark)) == want
    got_rejects = sorted((r["seq"], r["reason"]) for r in job.quarantine(spark).collect())
    assert got_rejects == sorted((s, reason) for s, reason, _ in want_rejects)
