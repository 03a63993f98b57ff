"""Cell operators: typed wide view, rows, stats, deletes, key changes, merges."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from dimweave.operators import cells as cell_ops
from dimweave.operators import rules as rule_ops
from dimweave.operators import sinks
from dimweave.plans import maintenance, queries, sync
from dimweave.sources.tables import read_changes, read_rule_changes, read_rules

from tests.model import load, replay

CELLS = ["sink_table", "row_key", "family", "column", "value", "seq"]


def _cells(spark, rows):
    return spark.createDataFrame(rows, "sink_table string, row_key string, family string, column string, value string, seq bigint")


def test_wide_view_casts(spark):
    rows = [
        ("t", "1", "info", "id", "1", 1),
        ("t", "1", "info", "price", "12.345", 1),
        ("t", "1", "info", "n", "7.5", 1),
        ("t", "1", "info", "at", "2026-06-01 08:00:00", 1),
        ("t", "2", "info", "price", "1e3", 2),
        ("t", "2", "info", "n", "abc", 2),
        ("t", "2", "info", "at", "2026-06-01", 2),
        ("t", "3", "info", "price", "99999999999999999.99", 3),
        ("t", "3", "info", "n", "-2.5", 3),
        ("t", "3", "info", "name", " edge ", 3),
        ("u", "1", "info", "price", "5", 4),
    ]
    cols = [("id", "bigint"), ("price", "decimal(16,2)"), ("n", "int"), ("at", "timestamp"), ("name", "string")]
    got = {r["row_key"]: r.asDict() for r in cell_ops.wide_view(_cells(spark, rows), "t", cols).collect()}
    assert set(got) == {"1", "2", "3"}
    assert got["1"]["id"] == 1 and got["1"]["price"] == decimal.Decimal("12.35") and got["1"]["n"] == 8
    assert got["1"]["at"] == dt.datetime(2026, 6, 1, 8, 0)
    assert got["2"]["price"] is None and got["2"]["n"] is None and got["2"]["at"] is None
    assert got["3"]["price"] is None and got["3"]["n"] == -3 and got["3"]["name"] == " edge "
    assert got["2"]["id"] is None


def test_rows_and_stats(spark):
    rows = [("t", "1", "info", "a", "x", 5), ("t", "1", "info", "b", "", 6), ("t", "2", "info", "a", "y", 9), ("u", "1", "f", "a", "z", 3)]
    current = _cells(spark, rows)
    maps = {(r["sink_table"], r["row_key"]): r["cells"] for r in cell_ops.dimension_rows(current).collect()}
    assert maps == {("t", "1"): {"a": "x", "b": ""}, ("t", "2"): {"a": "y"}, ("u", "1"): {"a": "z"}}
    stats = {r["sink_table"]: (r["rows"], r["cells"], r["max_seq"]) for r in cell_ops.dimension_table_stats(current).collect()}
    assert stats == {"t": (2, 3, 9), "u": (1, 1, 3)}


def test_delete_rows(spark):
    keyed = spark.createDataFrame(
        [(1, "insert", "t", "1"), (2, "delete", "t", "1"), (3, "update", "t", "1"), (4, "delete", "t", "2"), (5, "delete", "t", "2"), (6, "insert", "t", "3")],
        "seq bigint, op string, sink_table string, row_key string",
    )
    got = {(r["sink_table"], r["row_key"]): (r["last_delete_seq"], r["recreated"]) for r in cell_ops.delete_rows(keyed).collect()}
    assert got == {("t", "1"): (2, True), ("t", "2"): (5, False)}


def test_upsert_cells_ignore_deletes(spark, data_root):
    folder = f"{data_root}/odd"
    cells = queries.to_cells(spark, folder)
    rows = cells.collect()
    for skip_empty in (True, False):
        best = {}
        for r in rows:
            if skip_empty and r["value"] == "":
                continue
            key = (r["sink_table"], r["row_key"], r["column"])
            if key not in best or r["seq"] > best[key][5]:
                best[key] = tuple(r)
        got = {tuple(r) for r in cell_ops.upsert_cells(cells, skip_empty).select(*CELLS).collect()}
        assert got == set(best.values())


@pytest.mark.parametrize("skip_empty", [True, False])
def test_cells_are_merged_in_as_many_tasks_as_asked_for(spark, skip_empty):
    # Row 0 takes a third of all writes; every seventh row change is a delete.
    value = F.when(F.col("id") % 5 == 0, "").otherwise(F.col("id").cast("string"))
    rows = spark.range(6000).select(
        F.when(F.col("id") % 1000 == 998, "u").otherwise("t").alias("sink_table"),
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).cast("string").alias("row_key"),
        F.lit("info").alias("family"),
        F.col("id").alias("seq"),
        (F.col("id") % 7 == 0).alias("is_delete"),
        F.when(F.col("id") % 7 != 0, F.concat(F.lit("c"), F.col("id") % 2)).alias("column"),
        F.when(F.col("id") % 7 != 0, value).alias("value"),
    )
    folded = sync.latest_rows(rows, skip_empty, tasks=20)
    assert folded.rdd.getNumPartitions() == 20
    assert sorted(map(str, folded.collect())) == sorted(map(str, sync.latest_rows(rows, skip_empty).collect()))
    cells = rows.where("NOT is_delete")
    merged = cell_ops.upsert_cells(cells, skip_empty, tasks=20)
    assert merged.rdd.getNumPartitions() == 20
    assert sorted(merged.collect()) == sorted(cell_ops.upsert_cells(cells, skip_empty).collect())


@pytest.mark.parametrize("fraction", [0.1, 0.5, 0.9])
def test_incremental_merge_equals_full_run(spark, data_root, tmp_path, fraction):
    folder = f"{data_root}/odd"
    changes, rules, rule_changes = read_changes(spark, folder), read_rules(spark, folder), read_rule_changes(spark, folder)
    seqs = sorted(r["seq"] for r in load(folder, "db_changes"))
    at = seqs[int(len(seqs) * fraction)]
    early_rules = rule_changes.where(F.col("seq") <= at)
    store = sync.run_sync(spark, changes.where(F.col("seq") <= at), rules, early_rules, str(tmp_path / "store"))
    versions = rule_ops.rule_intervals(rules, early_rules.unionByName(rule_changes.where(F.col("seq") > at)))
    later = sync.classify(changes.where(F.col("seq") > at), versions)
    maintenance.merge_into(store.tables, sync.keyed_rows(later))
    maintenance.merge_into(store.tables, sync.keyed_rows(later))
    got = {tuple(r) for r in maintenance.read_merged(spark, store.tables).select(*CELLS).collect()}
    want, _, _ = replay(load(folder, "db_changes"), load(folder, "dim_rules"), load(folder, "rule_changes"))
    assert got == want


def test_key_change_orphans(spark):
    import json

    msgs = [
        (1, {"database": "shop", "table": "s", "type": "insert", "data": {"id": 7, "n": "a"}}),
        (2, {"database": "shop", "table": "s", "type": "update", "data": {"id": 8, "n": "a"}, "old": {"id": 7}}),
        (3, {"database": "shop", "table": "s", "type": "update", "data": {"id": "9"}, "old": {"id": 9}}),
        (4, {"database": "shop", "table": "s", "type": "update", "data": {"id": 5, "n": "b"}, "old": {"id": 4}}),
    ]
    changes = spark.createDataFrame(
        [(s, None, json.dumps(m).encode()) for s, m in msgs], "seq bigint, kafka_ts timestamp, value binary"
    )
    rules = spark.createDataFrame([("s", "dim_s", "info", "id,n", "id", None)], "source_table string, sink_table string, sink_family string, sink_columns string, sink_row_key string, remark string")
    classified = sync.classify(changes, sync.static_versions(rules))
    got = {r["seq"]: tuple(r)[1:] for r in sync.key_change_orphans(classified).collect()}
    assert got == {2: ("dim_s", "7", "8", True), 4: ("dim_s", "4", "5", False)}


def test_merge_writes_only_the_rows_it_touches(spark, tmp_path):
    rows = [("t", str(k), "info", "a", f"v{k}", k) for k in range(40)] + [("u", "1", "info", "a", "x", 1)]
    root = str(tmp_path / "tables")
    sinks.write_sink_tables(_cells(spark, rows), root)
    before = sorted(p.name for p in (tmp_path / "tables").rglob("*"))
    keyed = spark.createDataFrame(
        [(100, "update", "t", "info", "3", {"a": "new"}), (101, "delete", "t", "info", "5", None)],
        "seq bigint, op string, sink_table string, sink_family string, row_key string, data map<string,string>",
    )
    maintenance.merge_into(root, keyed)
    assert sorted(p.name for p in (tmp_path / "tables").rglob("*")) == before
    assert {p.name for p in (tmp_path / "tables-merged").glob("sink_table=*")} == {"sink_table=t"}
    assert spark.read.parquet(f"{root}-merged").count() == 2
    got = {(r["row_key"], r["value"]) for r in maintenance.read_merged(spark, root).where("sink_table = 't'").collect()}
    assert ("3", "new") in got and not any(k == "5" for k, _ in got) and len(got) == 39
