"""Weights, scores and ranks against plain Python, for any size of the table of frequent features."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from dimweave.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs, target, percent, min_words, pairs, buckets):
    def words(text):
        return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))

    def codes(text):
        found = words(text)
        runs = found + ([f"{a} {b}" for a, b in zip(found, found[1:])] if pairs else [])
        return [crc32(run.encode()) % buckets for run in runs]

    s, t = (Counter(code for text in texts for code in codes(text)) for texts in ([t for _, t in docs], target))
    of_s, of_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = [math.floor(1000 * math.log((t[k] + 1) * of_s / ((s[k] + 1) * of_t))) for k in range(buckets)]
    rows = []
    for doc_id, text in docs:
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[code] for code in codes(text))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(codes(text)), weight, score, None, len(words(text))])
    able = sorted((row for row in rows if row[5] >= min_words), key=lambda row: (-row[3], row[0] or 0))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(row[:5]) for row in rows), key=str)


@pytest.mark.parametrize("pairs, table_size", [(False, 20_000), (True, 10), (True, 500)])
def test_equals_plain_python(spark, pairs, table_size):
    draw = random.Random(3)
    vocabulary = ["The", "river", "Été", "x1", "stone", "naïve", "A-b", "東京", "q" * 90] + [f"w{k}" for k in range(200)]

    def text():
        return draw.choice([" ", "  ", ", ", "\n"]).join(draw.choices(vocabulary, k=draw.randint(0, 60)))

    docs = [(k, text()) for k in range(300)] + [(7, "same words " * 15), (7, "same words " * 15), (None, text()), (301, None), (302, "")]
    target = [text() + " river stone" * 30 for _ in range(20)] + [None]
    # A column of the same name as a result, and one that is not used.
    frame = spark.createDataFrame([(k, t, 1, "x") for k, t in docs], "doc_id long, text string, rank int, lang string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(frame, wanted, 25, 12, pairs, 97, table_size=table_size)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, target, 25, 12, pairs, 97)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert importance.resample(docs.limit(0), docs, 50, 1).count() == 0
    assert importance.resample(docs, docs.limit(0), 100, 1).first().rank == 1


def test_ranks_run_through_all_partitions(spark):
    rows = spark.range(0, 50_000, 1, 7).selectExpr("id", "pmod(hash(id), 1000) AS score")
    ranked = importance.add_ranks(rows, "score", "id").orderBy("rank").collect()
    assert [row.rank for row in ranked] == list(range(1, 50_001))
    assert [(row.score, row.id) for row in ranked] == sorted((row.score, row.id) for row in ranked)


@pytest.mark.parametrize("size", [1, 5, 64])
def test_pieces_of_a_text_keep_its_words_and_pairs(monkeypatch, size):
    monkeypatch.setattr(importance, "_PIECE_BYTES", size)
    for text in ["", "   ", "one", " one  two ", "A long line, of ÉtÉ words " * 9 + " " * 90 + "end"]:
        words = [word.encode() for word in WORD.findall(text.replace("A", "a"))]
        found = [(own, list(pairs)) for own, pairs in importance._words(text)]
        assert [word for own, _ in found for word in own] == words
        assert [pair for _, pairs in found for pair in pairs] == list(zip(words, words[1:]))
