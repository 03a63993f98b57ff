"""Salted counts and sums equal the plain grouped results; hot-key reports."""

import collections

import pytest

from dimweave.operators import skew
from dimweave.plans import queries, sync
from dimweave.sources.tables import read_changes, read_rule_changes, read_rules, read_table

from tests.sqlcheck import bag, duck_rows

ORDER_LINE = ["userid", "order_no", "product_no", "color_no", "sale_amount", "ts"]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("buckets", [1, 2, 7, 64])
def test_salted_equals_plain(spark, folder, buckets):
    orders = read_table(spark, folder, "regional_orders")
    plain = bag(skew.count_by_key(orders, ["region"]).collect())
    assert bag(skew.salted_count(orders, ["region"], ORDER_LINE, buckets).collect()) == plain
    sums = skew.salted_sum_and_count(orders, ["region"], "sale_amount", ORDER_LINE, buckets)
    _, want = duck_rows(folder, queries.SALTED_SUM_BY_KEY_SQL)
    assert bag(sums.collect()) == bag(want)


def test_counts_keep_exact_groups(spark):
    # Made-up regions: case, edge spaces, shared prefixes and seven null keys.
    regions = ["east", "East", "east ", "north", "northeast", "north-east"] + [None] * 7
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(regions)], "id bigint, region string")
    got = dict(skew.salted_count(frame, ["region"], ["id"], 3).collect())
    assert got[None] == 7
    assert all(got[r] == 1 for r in regions if r is not None)
    assert len(got) == 7


def test_sql_counts(spark, folder):
    cols, want = duck_rows(folder, queries.COUNT_BY_KEY_SQL)
    assert bag(queries.count_by_key(spark, folder).collect()) == bag(want)
    assert bag(queries.salted_count(spark, folder).collect()) == bag(want)




def test_hot_keys_and_change_counts(spark, folder):
    changes, rules, rule_changes = read_changes(spark, folder), read_rules(spark, folder), read_rule_changes(spark, folder)
    keyed = sync.keyed_rows(sync.classify(changes, sync.rule_versions(rules, rule_changes)))
    rows = {(r["seq"], r["sink_table"], r["row_key"]) for r in keyed.select("seq", "sink_table", "row_key").collect()}
    counts = collections.Counter((t, k) for _, t, k in rows)
    got = {(r["sink_table"], r["row_key"]): r["changes"] for r in skew.salted_change_count(keyed, 5).collect()}
    assert got == dict(counts)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0].encode(), kv[0][1].encode()))[:20]
    hot = [(r["rank"], r["sink_table"], r["row_key"], r["changes"]) for r in skew.hot_row_keys(keyed).orderBy("rank").collect()]
    assert hot == [(i + 1, t, k, c) for i, ((t, k), c) in enumerate(order)]
    n = sum(counts.values())
    approx = {(r["sink_table"], r["row_key"]): r["est_changes"] for r in skew.approx_hot_keys(keyed).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in approx
        if c < 0.005 * n:
            assert key not in approx
    for key, est in approx.items():
        assert abs(est - counts[key]) <= 0.001 * n


def test_names_sharing_a_prefix_stay_apart(spark, data_root):
    nation = read_table(spark, f"{data_root}/sf0.001", "nation")
    plain = bag(skew.count_by_key(nation, ["n_name"]).collect())
    salted = bag(skew.salted_count(nation, ["n_name"], ["n_nationkey"], 4).collect())
    assert salted == plain
    assert len(salted) == nation.count()
