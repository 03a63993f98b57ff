"""Histories and lookups of random events against a plain replay, however the log is cut."""

import random

import pytest
from pyspark.sql import functions as F

from dimweave.operators import skew

SCHEMA = "row_key string, seq long, resets boolean, data map<string,string>"


def random_events(draw, n):
    out = []
    for seq in draw.sample(range(10 * n), n):
        gone = draw.random() < 0.2
        data = None if gone else {c: draw.choice(["x", "y", "", None]) for c in draw.sample("abc", draw.randint(0, 3))}
        out.append((draw.choice("ppppq"), seq, gone, data))
    return out + draw.choices(out, k=n // 10)


def replay(events):
    """Each row's content after each of its events."""
    rows, after = {}, {}
    for key, seq, gone, data in sorted(events, key=lambda e: e[1]):
        row = {} if gone else rows.get(key, {})
        rows[key] = row | {c: v for c, v in (data or {}).items() if v}
        after[key, seq] = rows[key]
    return after


def test_spread_join_equals_a_plain_one(spark):
    draw = random.Random(1)
    keys = ["hot"] * 10 + ["a", "b", None]
    large = spark.createDataFrame([(k, draw.choice(keys)) for k in range(3000)], "n long, k string")
    small = spark.createDataFrame([("hot", 1), ("a", 2), ("c", 3), (None, 4), ("a", 5)], "k string, v int")
    for how in ("left", "inner"):
        got = skew.join_spread(large, small, "k", how, hot_rows=1000, buckets=8)
        want = large.join(small, "k", how)
        assert got.columns == want.columns and sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = skew.join_spread(large, small, "k", "inner", hot_rows=1000, buckets=64)
        held = joined.where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert len(held) == 8 and max(row["count"] for row in held) < 1000
