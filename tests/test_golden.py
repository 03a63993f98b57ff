"""Hand-built change logs with known outcomes.

The messages below are made up for the tests; they cover null keys, quoted
keys, empty and null updates, deletes, key changes, other databases, tables
without a rule, malformed text and a tombstone.
"""

import datetime as dt
import json

import pytest

from dimweave.operators import sinks
from dimweave.plans import sync

TS = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)

RULES = [
    ("sku", "dim_sku", "info", "id,name,price,type", "id", None),
    ("brand", "dim_brand", "info", "id,name", "id", "owner"),
]
RULE_SCHEMA = "source_table string, sink_table string, sink_family string, sink_columns string, sink_row_key string, remark string"

LOG = [
    (1, '{"database":"shop","table":"sku","type":"bootstrap-start","data":{}}'),
    (2, '{"database":"shop","table":"sku","type":"bootstrap-insert","data":{"id":1,"name":"pen","price":2.25,"secret":"x"}}'),
    (3, '{"database":"shop","table":"sku","type":"insert","data":{"id":2,"name":"ink","price":9,"type":"refill"}}'),
    (4, '{"database":"shop","table":"sku","type":"update","data":{"id":"1","name":null,"price":3.75}}'),
    (5, '{"database":"shop","table":"sku","type":"update","data":{"id":2,"name":"","price":12345678.25}}'),
    (6, '{"database":"shop","table":"sku","type":"insert","data":{"id":3,"name":"pad","price":1}}'),
    (7, '{"database":"shop","table":"sku","type":"delete","data":{"id":3,"name":"pad","price":1}}'),
    (8, '{"database":"shop","table":"sku","type":"insert","data":{"id":3,"name":"pad2"}}'),
    (9, '{"database":"shop","table":"sku","type":"delete","data":{"id":99}}'),
    (10, '{"database":"shop","table":"orders","type":"insert","data":{"id":1}}'),
    (11, '{"database":"other","table":"sku","type":"update","data":{"id":1,"name":"wrong"}}'),
    (12, '{"database":"shop","table":"sku","type":"update","data":{"id":7,"name":"cap"}}'),
    (13, '{"database":"shop","table":"sku","type":"update","data":{"id":8,"name":"cap"},"old":{"id":7}}'),
    (14, '{"database":"shop","table":"sku","type":"insert","data":{"name":"no key"}}'),
    (15, '{"database":"shop","table":"sku","type":"insert","data":{"id":null}}'),
    (16, '{"database":"shop","table":"brand","type":"insert","data":{"id":1,"name":"文具"}}'),
    (17, '{"database":"shop","table":"brand","type":"insert","data":{"id":2,"name":"zed"}}'),
    (18, '{"database":"shop","table":"brand","type":"delete","data":{"id":2}}'),
    (19, "{bad"),
    (20, None),
]


def changes_frame(spark, log):
    rows = [(s, TS, None if v is None else v.encode("utf-8")) for s, v in log]
    return spark.createDataFrame(rows, "seq bigint, kafka_ts timestamp, value binary")


def rules_frame(spark, rules=RULES):
    return spark.createDataFrame(rules, RULE_SCHEMA)


def rule_log_frame(spark, messages):
    rows = [(s, None if m is None else json.dumps(m)) for s, m in messages]
    return spark.createDataFrame(rows, "seq bigint, value string")


def wide(cells):
    out = {}
    for r in cells:
        out.setdefault((r["sink_table"], r["row_key"]), {})[r["column"]] = r["value"]
    return out


def test_golden_log(spark):
    changes = changes_frame(spark, LOG)
    got = wide(sync.sync_cells(changes, rules_frame(spark), None).collect())
    assert got == {
        ("dim_sku", "1"): {"id": "1", "name": "pen", "price": "3.75"},
        ("dim_sku", "2"): {"id": "2", "name": "ink", "price": "12345678.25", "type": "refill"},
        ("dim_sku", "3"): {"id": "3", "name": "pad2"},
        ("dim_sku", "7"): {"id": "7", "name": "cap"},
        ("dim_sku", "8"): {"id": "8", "name": "cap"},
        ("dim_brand", "1"): {"id": "1", "name": "文具"},
    }


def test_golden_keep_empty(spark):
    changes = changes_frame(spark, LOG)
    got = wide(sync.sync_cells(changes, rules_frame(spark), None, skip_empty=False).collect())
    assert got[("dim_sku", "2")]["name"] == ""


def test_golden_outcomes_and_rejects(spark):
    changes = changes_frame(spark, LOG)
    classified = sync.classify(changes, sync.static_versions(rules_frame(spark)))
    outcome = {r["seq"]: r["outcome"] for r in classified.select("seq", "outcome").collect()}
    assert outcome[20] == "null_value"
    assert outcome[19] == "malformed"
    assert outcome[1] == outcome[11] == outcome[15] == "invalid"
    assert outcome[10] == "unrouted"
    assert outcome[14] == "missing_key"
    assert outcome[9] == outcome[7] == outcome[18] == "delete"
    rejects = {(r["seq"], r["reason"]) for r in sync.rejects(classified).collect()}
    assert rejects == {(19, "malformed"), (14, "missing_key")}
    audit = {r["outcome"]: r["messages"] for r in sync.sync_audit(classified).collect()}
    assert sum(audit.values()) == len(LOG)
    assert set(audit) == set(sync.OUTCOMES)


def test_sync_job_writes_tables_and_quarantine(spark, tmp_path):
    changes = changes_frame(spark, LOG)
    root = str(tmp_path / "store")
    store = sync.run_sync(spark, changes, rules_frame(spark), None, root)
    first = sorted(tuple(r) for r in sinks.read_sink_tables(spark, store.tables).collect())
    assert {r[0] for r in first} == {"dim_sku", "dim_brand"}
    brand = sinks.read_sink_table(spark, store.tables, "dim_brand").collect()
    assert {(r["row_key"], r["column"]) for r in brand} == {("1", "id"), ("1", "name")}
    assert sinks.is_complete(spark, store.root)
    # Running again with the same input leaves the same stored tables.
    sync.run_sync(spark, changes, rules_frame(spark), None, root)
    again = sync.latest_store(spark, root)
    assert again.root.split("/")[-1] != store.root.split("/")[-1]
    assert first == sorted(tuple(r) for r in sinks.read_sink_tables(spark, again.tables).collect())
    # After a delete that empties a table, nothing of the earlier run is left in it.
    gone = '{"database":"shop","table":"brand","type":"delete","data":{"id":1,"name":"x"}}'
    sync.run_sync(spark, changes.unionByName(changes_frame(spark, [(99, gone)])), rules_frame(spark), None, root)
    stored = sinks.read_sink_tables(spark, sync.latest_store(spark, root).tables)
    assert {r["sink_table"] for r in stored.collect()} == {"dim_sku"}
    q = sorted((r["seq"], r["reason"]) for r in sync.read_quarantine(spark, store).collect())
    assert q == [(14, "missing_key"), (19, "malformed")]


def _rule(source, sink, columns):
    return {"source_table": source, "sink_table": sink, "sink_family": "info", "sink_columns": columns, "sink_row_key": "id"}


# Rule changes interleaved with data changes in one seq numbering.
RULE_LOG = [
    (2, {"op": "r", "before": None, "after": _rule("sku", "dim_sku", "id,name")}),
    (4, {"op": "c", "before": None, "after": _rule("brand", "dim_brand", "id,name")}),
    (6, {"op": "u", "before": _rule("sku", "dim_sku", "id,name"), "after": _rule("sku", "dim_sku", "id,price")}),
    (8, {"op": "d", "before": _rule("sku", "dim_sku", "id,price"), "after": None}),
    (10, None),
]
DATA_LOG = [
    (1, '{"database":"shop","table":"sku","type":"insert","data":{"id":1,"name":"a","price":1}}'),
    (3, '{"database":"shop","table":"brand","type":"insert","data":{"id":1,"name":"b","price":1}}'),
    (5, '{"database":"shop","table":"brand","type":"insert","data":{"id":2,"name":"c","price":1}}'),
    (7, '{"database":"shop","table":"sku","type":"insert","data":{"id":2,"name":"d","price":2}}'),
    (9, '{"database":"shop","table":"sku","type":"insert","data":{"id":3,"name":"e","price":3}}'),
]


def test_rule_changes_route_by_seq(spark):
    rules = rules_frame(spark, [("sku", "dim_sku", "info", "id,name", "id", None)])
    rule_log = rule_log_frame(spark, RULE_LOG)
    classified = sync.classify(changes_frame(spark, DATA_LOG), sync.rule_versions(rules, rule_log))
    routed = {r["seq"]: (r["sink_table"], r["sink_columns"]) for r in sync.routed_rows(classified).collect()}
    assert routed == {1: ("dim_sku", "id,name"), 5: ("dim_brand", "id,name"), 7: ("dim_sku", "id,price")}


def test_managed_tables(spark):
    rules = rules_frame(spark, [("sku", "dim_sku", "info", "id,name", "id", None)])
    rule_log = rule_log_frame(spark, RULE_LOG)
    changes = changes_frame(spark, DATA_LOG)
    managed = wide(sync.sync_cells(changes, rules, rule_log, manage_tables=True).collect())
    assert managed == {("dim_brand", "2"): {"id": "2", "name": "c"}}
    plain = wide(sync.sync_cells(changes, rules, rule_log).collect())
    assert plain == {
        ("dim_sku", "1"): {"id": "1", "name": "a"},
        ("dim_sku", "2"): {"id": "2", "price": "2"},
        ("dim_brand", "2"): {"id": "2", "name": "c"},
    }


@pytest.mark.parametrize("skip_empty", [True, False])
def test_fold_is_order_and_copy_insensitive(spark, skip_empty):
    changes = changes_frame(spark, LOG + LOG[::-1])
    once = sorted(tuple(r) for r in sync.sync_cells(changes_frame(spark, LOG), rules_frame(spark), None, skip_empty=skip_empty).collect())
    twice = sorted(tuple(r) for r in sync.sync_cells(changes, rules_frame(spark), None, skip_empty=skip_empty).collect())
    assert once == twice


def test_sink_tables_readable_by_name(spark, tmp_path):
    from dimweave.operators import rules as rule_ops

    changes = changes_frame(spark, LOG)
    store = sync.run_sync(spark, changes, rules_frame(spark), None, str(tmp_path / "store"))
    stored = sinks.read_sink_tables(spark, store.tables)
    present = stored.select("sink_table").distinct().selectExpr(
        "sink_table", "true AS live", "CAST(NULL AS BIGINT) AS reset_seq",
        "CAST(NULL AS ARRAY<STRING>) AS families", "CAST(NULL AS BIGINT) AS last_seq",
    )
    names = sinks.register_tables(spark, store.tables, present, rule_ops.SINK_NAME_PATTERN)
    assert sorted(names) == ["dim_brand", "dim_sku"]
    assert spark.table("dim_brand").count() == 2
