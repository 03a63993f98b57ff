"""The shuffle is a permutation, can be inverted, and fills shards evenly."""

import numpy as np
import pytest

from dimweave.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_and_inverse(n):
    places = sharding.permute(np.arange(n), n, seed=3)
    assert sorted(places) == list(range(n))
    assert (sharding.permute(places, n, seed=3, back=True) == np.arange(n)).all()


def test_the_order_looks_shuffled():
    places = sharding.permute(np.arange(100_000), 100_000)
    assert abs(np.corrcoef(places, np.arange(100_000))[0, 1]) < 0.02
    assert np.bincount(places[:8000] % 8).min() > 850


def test_shards_are_even_and_computable(spark):
    rows = [(k % 500, "x") for k in range(1003)] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "id long, shard string")
    got = sharding.assign_shards(df, ["id"], 8).collect()
    again = sharding.assign_shards(df.repartition(5), ["id"], 8).collect()
    assert sorted((str(r.id), r.shard, r.slot) for r in got) == sorted(
        (str(r.id), r.shard, r.slot) for r in again
    )
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert {len(own) for own in slots.values()} == {125, 126}
    assert all(sharding.row_at(r.shard, r.slot, len(got), 8) == r.row_number for r in got)
    assert sharding.assign_shards(df.limit(0), ["id"], 8).count() == 0
    dotted = sharding.assign_shards(df.withColumnRenamed("shard", "a.b"), ["id"], 8)
    assert dotted.columns == ["id", "a.b", "row_number", "shard", "slot"] and dotted.count() == len(rows)


def test_numbers_are_gapless_over_many_groups(spark):
    numbered = sharding.number_rows(spark.range(5000), ["id"], per_group=100)
    assert sorted(r.row_number for r in numbered.collect()) == list(range(5000))
