"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the distinct n-grams it holds, hashed into buckets.
Each feature is scaled by its naive Bayes log-count ratio, the log of how much
more often it occurs in toxic than in other labelled texts; a logistic
regression is fitted on the scaled features.  The model is fitted on a bounded
sample of labelled texts and then scores every whole text.

A null or empty text has no features and gets the score of the intercept.
Equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimweave.llm.tables import add_columns, class_shares, labelled_sample
from dimweave.llm.text_arrays import slices

SIZES = (3, 4, 5)
BUCKETS = 1 << 20
_PAD = " " * (max(SIZES) - 1)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by bucket; 0 where the feature is not used
    intercept: float


def _grams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The bucket of the n-gram at each character, for each size, and where each text ends."""
    padded = [_PAD + text.lower() + _PAD for text in texts]
    ends = np.cumsum([len(text) for text in padded])
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes <= 32, np.uint32(32), codes)
    rolled, grams = np.zeros(len(codes), np.uint32), []
    for k in range(max(SIZES)):
        rolled = rolled * np.uint32(0x01000193)
        rolled[: len(codes) - k] ^= codes[k:]
        if k + 1 in SIZES:
            spread = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * k)
            grams.append(spread >> np.uint32(32 - BUCKETS.bit_length() + 1))
    return grams, ends


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted; ``values`` are not negative."""
    values.sort()
    return values[np.diff(values, prepend=-1) != 0]


def _features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct (text, bucket) pairs, some texts at a time."""
    for first in range(0, len(texts), 64):
        grams, ends = _grams(texts[first : first + 64])
        text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)) + first
        pairs = _distinct(np.concatenate([text * BUCKETS + gram for gram in grams]))
        yield pairs // BUCKETS, pairs % BUCKETS


def fit(
    sample: list[tuple[str, int]],
    share: float,
    min_texts: int = 4,
    max_features: int = 10_000,
    penalty: float = 1.0,
    steps: int = 200,
) -> ToxicityModel:
    """Fit on ``(text, label)`` rows; ``share`` is the share of toxic texts to expect.

    Of the features in at least ``min_texts`` texts and much commoner in one
    class, the ``max_features`` whose ratio is largest for its standard error
    are used; that bounds the memory of the fit.  Without both classes nothing
    tells texts apart, and every text gets a score of almost 0.
    """
    share = min(max(share, 1e-3), 1 - 1e-3)
    prior = float(np.log(share / (1 - share)))
    labels = np.array([label for _, label in sample], float)
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -30.0)
    texts = [text for text, _ in sample]
    toxic, clean = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for text, bucket in _features(texts):
        toxic += np.bincount(bucket, labels[text], BUCKETS)
        clean += np.bincount(bucket, 1 - labels[text], BUCKETS)
    in_toxic, in_clean = (toxic + 1) / (labels.sum() + 2), (clean + 1) / ((1 - labels).sum() + 2)
    ratio = np.log(in_toxic / in_clean)
    strength = np.abs(ratio) / np.sqrt(1 / (toxic + 1) + 1 / (clean + 1))
    strength[(toxic + clean < min_texts) | (np.abs(ratio) <= 1)] = 0
    used = np.zeros(BUCKETS, bool)
    used[np.argsort(-strength, kind="stable")[:max_features]] = True
    used &= strength > 0
    number = np.cumsum(used, dtype=np.int32) - 1
    held = [
        (text[used[bucket]].astype(np.int32), number[bucket[used[bucket]]])
        for text, bucket in _features(texts)
    ]
    text, column = (np.concatenate(part) for part in zip(*held))
    scale = ratio[used]
    # Each class weighs as much as it is expected to occur.
    weight = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    weights, intercept = np.zeros(len(scale)), prior
    moments = np.zeros((2, len(scale) + 1))
    for step in range(1, steps + 1):
        margin = intercept + np.bincount(text, (weights * scale)[column], len(labels))
        error = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels)
        slope = np.bincount(column, error[text], len(scale)) * scale + penalty * weights
        slope = np.append(slope, error.sum()) / len(labels)
        moments[0] += 0.1 * (slope - moments[0])
        moments[1] += 0.01 * (slope**2 - moments[1])
        move = (moments[0] / (1 - 0.9**step)) / (
            np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8
        )
        weights -= 0.02 * move[:-1]
        intercept -= 0.02 * move[-1]
    out = np.zeros(BUCKETS, np.float32)
    out[used] = weights * scale
    return ToxicityModel(out, float(intercept))


def score(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    """Probability of each whole text being toxic."""
    if not texts:
        return np.zeros(0)
    grams, ends = _grams(texts)
    hits = []
    for gram in grams:
        at = np.flatnonzero(model.weights[gram])
        hits.append(np.searchsorted(ends, at, "right") * BUCKETS + gram[at])
    found = _distinct(np.concatenate(hits))
    total = np.bincount(found // BUCKETS, model.weights[found % BUCKETS], len(texts))
    return 1 / (1 + np.exp(-np.clip(total + model.intercept, -30, 30)))


def train(
    documents: DataFrame, labels: DataFrame, per_class: int = 3000, max_chars: int = 20_000
) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled texts of each class, each up to ``max_chars`` long."""
    sample = labelled_sample(documents, labels, "toxic", per_class, max_chars)
    return fit(sample, class_shares(labels, "toxic"))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (0 or 1) in place of ``text``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        scores = [np.zeros(0)]
        for part in slices(column):
            texts = column.slice(part.first, len(part)).to_pylist()
            scores.append(score(shared.value, [text or "" for text in texts]))
        every = np.concatenate(scores)
        return {"score": pa.array(every), "predicted": pa.array((every >= threshold).astype("i4"))}

    return add_columns(documents, "text", "score double, predicted int", compute)
