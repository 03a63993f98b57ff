"""Quality scores learned from preference pairs (Bradley-Terry).

Each text is described by shares and counts (symbols, capitals, repeated
words and lines, word lengths and so on), each cut at its quantiles into
steps.  A preferred text beats another with a probability that is logistic in
the difference of their scores, so the weights come from a logistic loss on
feature differences of good-and-poor pairs.  The cut between good and poor is
the quantile of the scores that matches the share of poor texts.  All of it is
learned from every labelled text.

A null or empty text has zero for every measure and gets the score of that
description.  Equal texts get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.llm.tables import add_columns, known_labels
from dimweave.llm.text_arrays import Texts, repeated, slices
from dimweave.session import cut

BINS = 12
# Texts of the other class that each one is compared with, at least.
ROUNDS = 4
# About as many texts of the rarer class are in each group that is paired.
FEWEST_OF_CLASS = 500


def _bytes(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


_COUNTED = [
    _bytes("#*$%&|<>{}[]\\^~=+_@"),
    _bytes("|"),
    _bytes("!?"),
    _bytes(".,;:"),
    _bytes("0123456789"),
    _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _bytes("abcdefghijklmnopqrstuvwxyz"),
    _bytes("\n"),
]


def describe(texts: Texts) -> np.ndarray:
    """One row of measures per text."""
    words, n_bytes = np.diff(texts.word_bounds), np.diff(texts.bounds)
    hashes, text = texts.word_hashes, texts.text_of_word
    own = hashes ^ (text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    as_before = np.zeros(len(own), bool)
    as_before[1:] = own[1:] == own[:-1]
    kinds = np.zeros(len(own), bool)
    kinds[np.unique(own, return_index=True)[1]] = True
    at, windows = texts.windows(5)
    again = np.zeros(len(own), bool)
    again[at] = repeated(windows ^ (text[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
    long = texts.ends - texts.starts
    per_word = [as_before, kinds, again, long <= 2, long >= 15, ~np.isin(long, range(1, 30))]
    return np.stack(
        [np.log1p(words), texts.per_text(long) / np.maximum(words, 1)]
        + [texts.count(flags[texts.data]) / np.maximum(n_bytes, 1) for flags in _COUNTED]
        + [texts.per_text(flags) / np.maximum(words, 1) for flags in per_word],
        axis=1,
    )


@dataclass
class QualityModel:
    cuts: np.ndarray  # measures x (BINS - 1)
    weights: np.ndarray  # measures x BINS
    threshold: float
    spread: float

    def raw(self, measures: np.ndarray) -> np.ndarray:
        steps = (measures[:, :, None] > self.cuts[None]).sum(2)
        return self.weights[np.arange(len(self.cuts)), steps].sum(1)

    def score(self, measures: np.ndarray) -> np.ndarray:
        """From 0 to 1; one half at the threshold."""
        margin = (self.raw(measures) - self.threshold) / self.spread
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _rows(measures: pa.Array) -> np.ndarray:
    """Measures that Spark holds as arrays, one row per text."""
    return measures.flatten().to_numpy(zero_copy_only=False).reshape(len(measures), -1)


def _cuts(known: DataFrame, n: int) -> np.ndarray:
    """Where to cut each measure: at quantiles of all texts and of the poor ones, which may be few."""
    every, poor = [k / BINS for k in range(1, BINS)], [0.1, 0.3, 0.5, 0.7, 0.9]
    found = known.agg(
        *(F.percentile_approx(F.get("measures", F.lit(k)), every) for k in range(n)),
        *(F.percentile_approx(F.when(F.col("label") == 0, F.get("measures", F.lit(k))), poor) for k in range(n)),
    ).first()
    return np.sort(np.hstack([np.array(found[:n]), np.array(found[n:])]))


def _pairs(known: DataFrame, cuts: np.ndarray, groups: int) -> DataFrame:
    """Pairs of a good and a poor text, as the difference of their steps (``features``).

    Texts are dealt into groups by their ids, and within a group each one meets
    ``ROUNDS`` texts of the other class or more.  In every other pair the poor
    text comes first, and the label is 0.
    """
    n, width = len(cuts), cuts.shape[1] + 1

    def meet(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id").combine_chunks()
        labels = group["label"].to_numpy()
        good, poor = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
        most = max(len(good), len(poor)) if len(good) and len(poor) else 0
        turn = np.arange(ROUNDS * most)
        first, second = turn % max(len(good), 1), (turn + turn // max(most, 1)) % max(len(poor), 1)
        steps = group["steps"]
        return pa.table({"good": steps.take(good[first]), "poor": steps.take(poor[second]), "label": turn % 2.0})

    def steps(column: pa.Array) -> dict[str, pa.Array]:
        found = (_rows(column)[:, :, None] > cuts[None]).sum(2).astype(np.uint8)
        return {"steps": pa.array([row.tobytes() for row in found], pa.binary())}

    def differ(column: pa.Array) -> dict[str, pa.Array]:
        out = np.zeros((len(column), n * width))
        row = np.arange(len(column))[:, None]
        sign = column.field("label").to_numpy(zero_copy_only=False)[:, None] * 2 - 1
        for name, value in (("good", 1), ("poor", -1)):
            held = np.frombuffer(b"".join(column.field(name).to_pylist()), np.uint8).reshape(-1, n)
            out[row, held + np.arange(n) * width] += value * sign
        ends = np.arange(len(column) + 1, dtype=np.int32) * (n * width)
        return {"difference": pa.ListArray.from_arrays(ends, out.ravel())}

    stepped = add_columns(known, "measures", "steps binary", steps)
    stepped = stepped.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    # Some groups to a task: the regression reads the pairs many times.
    dealt = stepped.repartition(groups // 4 + 1, "group")
    met = dealt.groupBy("group").applyInArrow(meet, "good binary, poor binary, label double")
    pairs = add_columns(met.select("label", F.struct("*").alias("pair")), "pair", "difference array<double>", differ)
    return pairs.select("label", array_to_vector("difference").alias("features"))


def fit(known: DataFrame, penalty: float = 1e-3, steps: int = 100) -> QualityModel:
    """Fit on all described texts ``(doc_id, measures, label)``.

    Each pair sets a good text against a poor one.  Without both classes all
    texts get the same score, on the side of the class there is.
    """
    n = 2 + len(_COUNTED) + 6
    good, poor = known.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not good or not poor:
        return QualityModel(np.zeros((n, 1)), np.zeros((n, 2)), (poor > 0) / 2 - (good > 0) / 2, 1.0)
    cuts = _cuts(known, n)
    pairs = _pairs(known, cuts, -(-min(good, poor) // FEWEST_OF_CLASS))
    regression = LogisticRegression(
        maxIter=steps, regParam=penalty, fitIntercept=False, standardization=False
    )
    weights = regression.fit(pairs).coefficients.toArray().reshape(n, -1)
    model = QualityModel(cuts, weights, 0.0, 1.0)
    raw = add_columns(known, "measures", "raw double", lambda column: {"raw": pa.array(model.raw(_rows(column)))})
    # As many texts are below the threshold as there are poor ones.
    rank = (poor - 0.5) / (good + poor)
    below, deviation = raw.agg(F.percentile_approx("raw", rank, 100_000), F.stddev_pop("raw")).first()
    above = raw.where(F.col("raw") > below).agg(F.min("raw")).first()[0]
    model.threshold = below if above is None else (below + above) / 2
    model.spread = max(deviation / 4, 1e-6)
    return model


def train(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on every labelled text, whole."""

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        found = np.concatenate([np.zeros((0, 2 + len(_COUNTED) + 6)), *map(describe, slices(column))])
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return {"measures": pa.ListArray.from_arrays(ends, found.ravel())}

    # Described before the join, so that no text is shuffled.
    described = add_columns(documents.select("doc_id", "text"), "text", "measures array<double>", compute)
    known = cut(described.join(known_labels(labels, "quality"), "doc_id"))
    return fit(known)


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (0 or 1) in place of ``text``."""

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        scores = [model.score(describe(texts)) for texts in slices(column)]
        every = np.concatenate([np.zeros(0), *scores])
        return {"score": pa.array(every), "predicted": pa.array((every >= threshold).astype("i4"))}

    return add_columns(documents, "text", "score double, predicted int", compute)
