"""Rule snapshot, rule log and rule versions."""

import json

import pytest

from dimweave.operators import rules as rule_ops
from dimweave.plans import queries
from dimweave.sources.tables import read_rule_changes, read_rules

from tests.model import load
from tests.sqlcheck import bag, duck_rows


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize(
    "name, sql",
    [
        ("rule_snapshot", queries.RULE_SNAPSHOT_SQL),
        ("current_rules", queries.CURRENT_RULES_SQL),
        ("rule_intervals", queries.RULE_INTERVALS_SQL),
        ("parse_rule_changes", queries.PARSE_RULE_CHANGES_SQL),
        ("rule_sync", queries.RULE_SYNC_SQL),
    ],
)
def test_rule_queries_match_sql(spark, folder, name, sql):
    got = getattr(queries, name)(spark, folder)
    cols, want = duck_rows(folder, sql)
    assert got.columns == cols
    assert bag(got.collect()) == bag(want)


def _replay_rules(dim_rules, rule_changes, before):
    """Rules in force just before ``before``, replaying the log in order."""
    state = {r["source_table"]: (dict(r), None) for r in dim_rules}
    seen = set()
    for row in sorted(rule_changes, key=lambda r: r["seq"]):
        if row["value"] is None or row["seq"] >= before or row["seq"] in seen:
            continue
        seen.add(row["seq"])
        msg = json.loads(row["value"])
        if msg["op"] == "d":
            state.pop(msg["before"]["source_table"], None)
        else:
            state[msg["after"]["source_table"]] = (msg["after"], row["seq"])
    fields = rule_ops.RULE_FIELDS
    return sorted(
        (tuple(rule.get(f) for f in fields) + (seq, seq is None) for rule, seq in state.values()), key=repr
    )


def test_rules_with_fallback_matches_replay(spark, folder):
    dim_rules, rule_changes = load(folder, "dim_rules"), load(folder, "rule_changes")
    seqs = sorted({r["seq"] for r in rule_changes})
    for before in (seqs[0], seqs[len(seqs) // 2], seqs[len(seqs) // 2] + 1, seqs[-1] + 1):
        got = rule_ops.rules_with_fallback(read_rules(spark, folder), read_rule_changes(spark, folder), before)
        cols = rule_ops.RULE_FIELDS + ["seq", "from_snapshot"]
        assert sorted((tuple(r) for r in got.select(*cols).collect()), key=repr) == _replay_rules(
            dim_rules, rule_changes, before
        )


RULES = [
    ("a", "dim_a", "info", "id,name", "id", None),
    ("b", "dim_b", "info,ext", "id, name,", "id", None),
    ("c", "Dim-C", "", "name", "id", None),
    ("d", "dim_d", "info", "id,\tx", None, None),
]
SCHEMA = "source_table string, sink_table string, sink_family string, sink_columns string, sink_row_key string, remark string"


def test_validate_rules(spark):
    rules = spark.createDataFrame(RULES, SCHEMA)
    log = spark.createDataFrame([], "seq bigint, value string")
    got = {r["source_table"]: r["issues"] for r in rule_ops.validate_rules(rules, log).collect()}
    assert got == {
        "b": ["empty_column", "several_families", "untrimmed_column"],
        "c": ["bad_sink_name", "key_not_listed", "missing_field"],
        "d": ["key_not_listed", "missing_field", "untrimmed_column"],
    }


def test_table_lifecycle_and_resets(spark):
    rule = lambda t, s: {"source_table": t, "sink_table": s, "sink_family": "info,,x", "sink_columns": "id", "sink_row_key": "id"}
    msgs = [
        (5, {"op": "c", "before": None, "after": rule("e", "dim_e")}),
        (6, {"op": "u", "before": rule("e", "dim_e"), "after": rule("e", "dim_e2")}),
        (7, {"op": "d", "before": rule("a", "dim_a"), "after": None}),
        (8, {"op": "d", "before": rule("x", "Bad Name"), "after": None}),
        (9, None),
    ]
    log = spark.createDataFrame([(s, None if m is None else json.dumps(m)) for s, m in msgs], "seq bigint, value string")
    rules = spark.createDataFrame(RULES[:1], SCHEMA)
    got = {(r["seq"], r["sink_table"]): (r["op"], r["action"], r["families"]) for r in rule_ops.table_lifecycle(rules, log).collect()}
    assert got == {
        (None, "dim_a"): ("r", "create_if_absent", ["info"]),
        (5, "dim_e"): ("c", "create_if_absent", ["info", "x"]),
        (6, "dim_e2"): ("u", "recreate", ["info", "x"]),
        (7, "dim_a"): ("d", "drop", None),
        (8, "Bad Name"): ("d", "drop", None),
    }
    from dimweave.operators import sinks

    catalog = sinks.table_catalog(rule_ops.table_lifecycle(rules, log), rule_ops.SINK_NAME_PATTERN)
    resets = {r["sink_table"]: r["reset_seq"] for r in catalog.where("reset_seq is not null").collect()}
    assert resets == {"dim_e2": 6, "dim_a": 7}


def test_snapshot_then_changes_order(spark, folder):
    rows = queries.snapshot_then_changes(spark, folder).collect()
    seqs = [r["seq"] for r in rows]
    n_snap = seqs.count(None)
    assert n_snap == len(load(folder, "dim_rules"))
    assert all(s is None for s in seqs[:n_snap])
    tail = seqs[n_snap:]
    assert tail == sorted(tail) and len(tail) == len(set(tail))


def test_table_catalog(spark):
    from dimweave.operators import sinks

    rule = lambda t, s: {"source_table": t, "sink_table": s, "sink_family": "info", "sink_columns": "id", "sink_row_key": "id"}
    msgs = [
        (5, {"op": "u", "before": rule("a", "dim_a"), "after": rule("a", "dim_a")}),
        (6, {"op": "d", "before": rule("b", "dim_b"), "after": None}),
        (7, {"op": "c", "before": None, "after": rule("b", "dim_b")}),
        (8, {"op": "d", "before": rule("c", "Bad Name"), "after": None}),
        (9, {"op": "d", "before": rule("e", "dim_e"), "after": None}),
    ]
    log = spark.createDataFrame([(s, json.dumps(m)) for s, m in msgs], "seq bigint, value string")
    rules = spark.createDataFrame(
        [("a", "dim_a", "info", "id", "id", None), ("b", "dim_b", "info,x", "id", "id", None), ("e", "dim_e", "f", "id", "id", None)],
        SCHEMA,
    )
    actions = rule_ops.table_lifecycle(rules, log)
    cat = {r["sink_table"]: (r["live"], r["reset_seq"], r["families"]) for r in sinks.table_catalog(actions, rule_ops.SINK_NAME_PATTERN).collect()}
    assert cat == {
        "dim_a": (True, 5, ["info"]),
        "dim_b": (True, 6, ["info"]),
        "dim_e": (False, 9, ["f"]),
    }


def test_dirty_rules_in_the_tables_are_flagged(spark, folder):
    flagged = {}
    for r in queries.validate_rules(spark, folder).collect():
        flagged.setdefault(r["source_table"], set()).update(r["issues"])
    assert "empty_column" in flagged["province"]
    assert "untrimmed_column" in flagged["category3"]
    assert "several_families" in flagged["warehouse"]
    assert not any("bad_sink_name" in v for v in flagged.values())


def test_console_sink_prints_the_rule_stream(spark, folder, tmp_path):
    from dimweave.sources import topics
    from dimweave.streaming.scans import print_stream

    stream = topics.file_topic(spark, folder, topics.RULE_LOG_SCHEMA, "rule_changes")
    query = print_stream(stream, str(tmp_path / "checkpoint"), rows=5, available_now=True)
    query.awaitTermination()
    assert query.exception() is None
