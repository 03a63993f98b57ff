"""Importance resampling: draw the documents whose words are distributed like those of a target corpus.

Words, and with ``pairs`` also runs of two words, are features hashed into
buckets by CRC-32.  A bucket's gain is the log of how much more of the target
than of the documents falls into it; a document's weight is the sum of its
features' gains.  Adding Gumbel noise, decided by a hash of the document's id,
to the weights and taking the highest scores draws without replacement in
proportion to the weights.

The most frequent features are counted over all documents.  The CRC states of
those words and the buckets of those pairs are sent to every task; the rest of
the vocabulary, however large, is hashed where it occurs.  Both ways give the
same buckets, so totals and weights are exact for any size of the table.

A null text has no words.  A null id counts as an empty one.  Repeated rows are
drawn one by one, and equal scores go to the lesser id first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimweave.llm.tables import add_columns, batch_of
from dimweave.session import cut

# Lower-cases A-Z; what is neither letter, digit nor beyond ASCII parts words.
_FOLDED = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower()
)
_PIECE_BYTES = 1 << 20
# Longer words stay out of the table, so its size is bounded in bytes too.
_TABLE_WORD_BYTES = 64


class States(dict):
    """CRC-32 of a word: looked up if it is frequent, computed if not."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Bucket of two words in a row, continued from the first one's state if not looked up."""

    def __init__(self, states: States, buckets: int, known: list[tuple[bytes, bytes]] = ()) -> None:
        self.states, self.buckets = states, buckets
        super().__init__({pair: self.__missing__(pair) for pair in known})

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets

    def __reduce__(self) -> tuple:
        return PairBuckets, (self.states, self.buckets, list(self))


def _words(text: str) -> Iterator[tuple[list[bytes], Iterator[tuple[bytes, bytes]]]]:
    """The words of a text and the pairs that end in them, about a megabyte at a time."""
    data, at, last = text.encode("utf-8", "surrogatepass").translate(_FOLDED), 0, []
    while at < len(data):
        end = data.find(b" ", at + _PIECE_BYTES) if at + _PIECE_BYTES < len(data) else len(data)
        words = data[at : end if end >= 0 else len(data)].split()
        at = end if end >= 0 else len(data)
        yield words, zip(chain(last, words), words if last else words[1:])
        last = words[-1:] or last


class Hasher:
    """Features of texts as buckets."""

    def __init__(self, frequent: list[bytes], buckets: int, pairs: bool) -> None:
        known = [tuple(feature.split(b" ")) for feature in frequent]
        self.buckets = buckets
        self.states = States({words[0]: crc32(words[0]) for words in known if len(words) == 1})
        self.pairs = PairBuckets(self.states, buckets, [p for p in known if len(p) == 2]) if pairs else None

    def pieces(self, text: str | None) -> Iterator[tuple[int, np.ndarray]]:
        """Number of words and the buckets of all features, a piece of the text at a time."""
        for words, pairs in _words(text or ""):
            codes = np.fromiter(map(self.states.__getitem__, words), np.int64, len(words)) % self.buckets
            if self.pairs is not None:
                codes = np.append(codes, np.fromiter(map(self.pairs.__getitem__, pairs), np.int64))
            yield len(words), codes


def frequent_features(documents: DataFrame, size: int, pairs: bool) -> list[bytes]:
    """About the ``size`` most frequent features of all documents.

    Each task counts its texts and drops rare features when it holds too many,
    so the choice may differ a little from the exact one; results never depend
    on it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for words, ending in _words(text.as_py() or ""):
                    counts.update(words)
                    if pairs:
                        counts.update(map(b" ".join, ending))
                    if len(counts) > 20 * size:
                        counts = Counter(dict(counts.most_common(5 * size)))
        found = [row for row in counts.most_common(2 * size) if len(row[0]) <= _TABLE_WORD_BYTES]
        yield batch_of(found, pa.schema([("feature", pa.binary()), ("n", pa.int64())]))

    counted = documents.select("text").mapInArrow(count, "feature binary, n long")
    most = counted.groupBy("feature").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "feature").limit(size)
    # Written first: collected directly, every partition would send its own ``size`` rows to the driver.
    return [bytes(row.feature) for row in cut(most).collect()]


def bucket_totals(documents: DataFrame, hasher) -> np.ndarray:
    """Features of all texts in each bucket; ``hasher`` is a broadcast ``Hasher``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(hasher.value.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, codes in hasher.value.pieces(text.as_py()):
                    totals += np.bincount(codes, minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": used, "n": totals[used]})

    counted = documents.select("text").mapInArrow(count, "bucket long, n long")
    totals = np.zeros(hasher.value.buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share in the target over that in the source, rounded down."""
    n = len(source)
    of_source, of_target = float(source.sum() + n), float(target.sum() + n)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * of_source / ((s + 1.0) * of_target)))
            for s, t in zip(source.tolist(), target.tolist())
        ],
        np.int64,
    )


def add_ranks(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in this order; they are sorted in ranges, not in one task."""
    placed = cut(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    starts = placed.groupBy(part.alias("_part")).count()
    starts = starts.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    rank = F.col("_start") + F.col("_at") - F.shiftleft("_part", 33) + 1
    return placed.join(F.broadcast(starts), part == F.col("_part")).select(*rows.columns, rank.alias("rank"))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    pairs: bool = True,
    buckets: int = 10_000,
    seed: int = 2024,
    table_size: int = 20_000,
) -> DataFrame:
    """Every document's ``(doc_id, n_features, weight, score, rank)``; ``rank`` is null if it is not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn.
    ``documents`` has the columns doc_id and text, ``target`` has text.
    """
    context = documents.sparkSession.sparkContext
    frequent = frequent_features(documents, table_size, pairs)
    hasher = context.broadcast(Hasher(frequent, buckets, pairs))
    gain = context.broadcast(gains(bucket_totals(documents, hasher), bucket_totals(target, hasher)))

    def weigh(column: pa.Array) -> dict[str, pa.Array]:
        rows = np.zeros((3, len(column)), np.int64)
        for at, text in enumerate(column):
            for n_words, codes in hasher.value.pieces(text.as_py()):
                rows[:, at] += n_words, len(codes), gain.value[codes].sum()
        return {name: pa.array(row) for name, row in zip(("n_words", "n_features", "weight"), rows)}

    weighed = add_columns(documents.select("doc_id", "text"), "text", "n_words long, n_features long, weight long", weigh)
    named = F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    scored = cut(weighed.withColumn("score", F.col("weight") + noise))
    long_enough = F.col("n_words") >= min_words
    chosen = scored.where(long_enough).count() * percent // 100
    ranked = add_ranks(scored.where(long_enough), F.desc("score"), "doc_id")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= chosen, F.col("rank")))
    others = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")
