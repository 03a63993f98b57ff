"""Message-level queries against Python computations over the same rows."""

import collections
import pytest
from pyspark.sql import functions as F

from dimweave.functions.json_text import parse_message_text
from dimweave.operators.changes import ROW_CHANGE_TYPES
from dimweave.plans import queries, stream_queries
from dimweave.sources.tables import read_changes
from dimweave.sources import topics
from dimweave.streaming.scans import read_sunk, sink_to_files

from tests.model import load, replay


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _decoded(folder):
    return [(r["seq"], r["value"].decode("utf-8", errors="replace")) for r in load(folder, "db_changes") if r["value"] is not None]


def test_decode_values(spark, folder):
    got = sorted((r["seq"], r["value"]) for r in queries.decode_values(spark, folder).collect())
    assert got == sorted(_decoded(folder))


def _parsed(folder):
    out = []
    for seq, text in _decoded(folder):
        ok, db, table, typ, data, _ = parse_message_text(text)
        if ok:
            out.append((seq, db, table, typ, None if data is None else tuple(sorted(data.items()))))
    return out


def _rows(df):
    return sorted(
        ((r["seq"], r["database"], r["table"], r["type"], None if r["data"] is None else tuple(sorted(r["data"].items()))) for r in df.collect()),
        key=repr,
    )


def test_parse_and_filter(spark, folder):
    parsed = _parsed(folder)
    assert _rows(queries.parse_changes(spark, folder)) == sorted(parsed, key=repr)
    valid = [
        p for p in parsed
        if p[1] == "shop" and p[3] in ROW_CHANGE_TYPES and p[4] is not None and any(v is not None for _, v in p[4])
    ]
    assert _rows(queries.filter_changes(spark, folder)) == sorted(valid, key=repr)
    volume = collections.defaultdict(list)
    for seq, db, table, typ, _ in parsed:
        volume[(db, table, typ)].append(seq)
    want = sorted(((k[0], k[1], k[2], len(v), min(v), max(v)) for k, v in volume.items()), key=repr)
    got = sorted((tuple(r) for r in queries.change_volume_by_table(spark, folder).collect()), key=repr)
    assert got == want


def test_dedupe_messages(spark, folder):
    rows = load(folder, "db_changes")
    got = queries.dedupe_messages(spark, folder).collect()
    assert sorted(r["seq"] for r in got) == sorted({r["seq"] for r in rows})
    by_seq = {r["seq"]: r for r in rows}
    assert all(r["value"] == by_seq[r["seq"]]["value"] for r in got)


def test_routing_matches_replay(spark, folder):
    replay(load(folder, "db_changes"), load(folder, "dim_rules"), load(folder, "rule_changes"))
    want = sorted(((s, op, sink, data) for s, op, sink, data, _ in replay.routed), key=repr)
    pruned = queries.prune_columns(spark, folder).collect()
    got = sorted(((r["seq"], r["op"], r["sink_table"], tuple(sorted(r["data"].items()))) for r in pruned), key=repr)
    assert got == want
    keyed = sorted(((s, op, sink, key) for s, op, sink, _, key in replay.routed if key not in (None, "")), key=repr)
    assert sorted((tuple(r) for r in queries.row_keys(spark, folder).collect()), key=repr) == keyed
    unrouted = collections.defaultdict(list)
    for seq, table in replay.unrouted:
        unrouted[table].append(seq)
    want_u = sorted(((t, len(v), min(v), max(v)) for t, v in unrouted.items()), key=repr)
    assert sorted((tuple(r) for r in queries.unrouted_tables(spark, folder).collect()), key=repr) == want_u


def test_replay_scan_round_trip(spark, folder):
    got = sorted(((r["seq"], r["value"]) for r in stream_queries.replay_scan(spark, folder).collect()), key=repr)
    want = sorted(((r["seq"], r["value"]) for r in load(folder, "db_changes")), key=repr)
    assert got == want


def test_latest_scan_reads_only_new_messages(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    topic = str(tmp_path / "topic")
    changes = read_changes(spark, folder)
    at = queries.midpoint_seq(changes)
    changes.where(F.col("seq") <= at).coalesce(1).write.parquet(topic)
    out = str(tmp_path / "out")

    def run():
        stream = topics.from_latest(spark, topic, topics.CHANGE_SCHEMA, str(tmp_path / "start"))
        sink_to_files(stream, out, str(tmp_path / "checkpoint")).awaitTermination()
        return read_sunk(spark, out, topics.CHANGE_SCHEMA)

    assert run().count() == 0
    # While the job is down, newer messages arrive, and late ones of lower positions.
    changes.where(F.col("seq") > at).coalesce(1).write.mode("append").parquet(topic)
    changes.where(F.col("seq") <= at).limit(7).write.mode("append").parquet(topic)
    assert run().count() == changes.where(F.col("seq") > at).count() + 7
    changes.limit(3).write.mode("append").parquet(topic)
    assert run().count() == changes.where(F.col("seq") > at).count() + 10
