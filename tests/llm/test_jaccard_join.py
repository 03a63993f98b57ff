"""The similarity join against a comparison of all pairs, on texts built here."""

import random

import numpy as np
import pytest

from dimweave.llm import jaccard_join
from dimweave.llm.components import components


def shingles(text):
    words = (text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows, threshold=0.8):
    sets = [shingles(text) for _, text in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min(i for (i, _), own in zip(rows, group) if own == g) for g in group}
    return sorted((i, least[g], n) for (i, _), g, n in zip(rows, group, links))


def texts():
    draw = random.Random(5)
    words = [f"w{k}" for k in range(500)]
    rows = [None, "", " \n ", "short text", "short  text", "text short", "one"]
    for base in range(12):
        original = draw.choices(words, k=draw.choice([8, 60, 150]))
        rows.append(" ".join(original))
        for _ in range(draw.choice([0, 1, 5, 25])):
            edited = list(original)
            for _ in range(draw.randint(0, 6)):
                edited[draw.randrange(len(edited))] = draw.choice(words)
            rows.append(" ".join(edited))
    rows += rows[8:14] + ["same words " * 30] * 9
    draw.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("block, shingles", [(256, 1_000_000), (10, 1_000_000), (256, 300)])
def test_links_and_classes_equal_all_pairs(spark, monkeypatch, block, shingles):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", shingles)
    rows = texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, links int")
    got = jaccard_join.join_similar(docs).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == all_pairs(rows)
    assert sorted(r.doc_id for r in got if r["first"]) == sorted({r.class_id for r in got})


def test_rows_without_an_id_are_compared(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(None, text), (7, text + " end"), (5, "start " + text), (None, "other " * 9), (None, "other " * 9)]
    got = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in got)
    assert found == [(0, 0, 1), (0, 0, 1), (0, 5, 2), (5, 5, 2), (7, 5, 2)]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.join_similar(docs).count() == 0


def test_prefixes_are_long_enough_for_the_recall():
    length = jaccard_join.prefix_length(0.8, 24, 10, 0.999)
    assert 1 - (1 - 0.8**length) ** 24 >= 0.999 > 1 - (1 - 0.8 ** (length + 1)) ** 24
    assert jaccard_join.prefix_length(0.99, 24, 10, 0.9) == 10


def test_whole_labels_keep_the_recall_of_further_partners():
    assert 1 - (1 - 0.8**jaccard_join.LABEL) ** jaccard_join.TREES >= 0.999


def test_prefixes_are_shortened_for_classes_that_met_no_other(spark):
    # The nodes of one tree by 3, 2 and 1 values of a label.
    labels = {"a": "xyz", "b": "xyz", "c": "xyw", "d": "xv-", "e": "xv+", "f": "q--", "g": "xyu", "h": "r12", "i": "r13"}
    rows = [(k, *([hash(v[:n]) % 2**40] for n in (3, 2, 1))) for k, v in labels.items()]
    schema = "class string, nodes_3 array<long>, nodes_2 array<long>, nodes_1 array<long>"
    classes = spark.createDataFrame(rows, schema)

    def met(*lengths):
        return {tuple(r) for r in jaccard_join.meet(classes, lengths).collect() if r.node != r.root}

    whole = {("b", "a")}
    # c and g are below a node with a and b; of the two nodes r and xv, all below met none before.
    shorter = {("b", "a"), ("c", "a"), ("g", "a"), ("e", "d"), ("i", "h")}
    assert met(3) == whole
    assert met(3, 2) == shorter
    # Only f is still alone, and no other is below its node: the rest is not joined at x.
    assert met(3, 2, 1) == shorter


def test_components_of_chains_and_stars(spark):
    draw = np.random.default_rng(1)
    order = draw.permutation(300).tolist()
    links = list(zip(order[:99], order[1:100])) + [(order[100], x) for x in order[101:200]]
    found = components(spark.createDataFrame(links, "node long, root long"))
    want = {(x, min(own)) for own in (order[:100], order[100:200]) for x in own if x != min(own)}
    assert {tuple(r) for r in found.collect()} == want
