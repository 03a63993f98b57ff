"""The main text of web pages, found with a conditional random field over their blocks.

A linear chain gives each leaf block of a page a label, main text or other, from
the elements around it, the shape of its text and the label before it.  It is
trained on pages whose elements carry ``data-label="main"`` or
``data-label="other"`` and decoded by the Viterbi algorithm.

A null or empty page has an empty main text, as has one without main blocks.
Equal pages get equal texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.llm.html_blocks import Block, read_blocks
from dimweave.llm.tables import add_columns


def describe(blocks: list[Block]) -> list[list[str]]:
    """The features of each block of a page."""
    rows = []
    for k, block in enumerate(blocks):
        text, words = block.text, block.text.count(" ") + 1
        features = [
            *block.features,
            f"words:{min(words.bit_length(), 8)}",
            f"linked:{min(4, 4 * block.linked // len(text))}",
            f"ends:{text[-1] if text[-1] in '.!?:' else 'other'}",
        ]
        if k == 0 or k == len(blocks) - 1:
            features.append("first" if k == 0 else "last")
        if "©" in text:
            features.append("copyright")
        if words <= 12:
            features += {f"word:{word}" for word in text.lower().split()}
        rows.append(features)
    return rows


@dataclass
class BlockModel:
    weights: dict[str, float]  # for main text against other
    bias: float
    change: np.ndarray  # scores of label pairs, before x after

    def main_blocks(self, rows: list[list[str]]) -> list[bool]:
        """The best sequence of labels for the blocks of a page."""
        (stay, enter), (leave, remain) = self.change.tolist()
        other, main, back = 0.0, 0.0, []
        for k, features in enumerate(rows):
            score = self.bias + sum(self.weights.get(feature, 0.0) for feature in features)
            if k:
                to_other = (other + stay, main + leave)
                to_main = (other + enter, main + remain)
                back.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
                other, main = max(to_other), max(to_main)
            main += score
        labels = [main > other]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1][: len(rows)]


def _marginals(score: np.ndarray, size: np.ndarray, change: np.ndarray):
    """Probabilities of main text per block, and expected label pairs, of padded pages."""
    pages, length = score.shape
    unary = np.stack([np.zeros_like(score), score], 2)
    there = np.arange(length)[None] < size[:, None]
    ahead, behind = np.zeros((pages, length, 2)), np.zeros((pages, length, 2))
    ahead[:, 0] = unary[:, 0]
    for k in range(1, length):
        ahead[:, k] = unary[:, k] + np.logaddexp.reduce(ahead[:, k - 1, :, None] + change, 1)
    for k in range(length - 2, -1, -1):
        after = change + (unary[:, k + 1] + behind[:, k + 1])[:, None]
        behind[:, k] = np.where(there[:, k + 1, None], np.logaddexp.reduce(after, 2), 0)
    both = ahead + behind
    total = np.logaddexp.reduce(both, 2)
    pairs = ahead[:, :-1, :, None] + change + (unary + behind)[:, 1:, None] - total[:, :-1, None, None]
    return np.exp(both[..., 1] - total) * there, (np.exp(pairs) * there[:, 1:, None, None]).sum((0, 1))


def fit(pages: list[str], steps: int = 200, penalty: float = 0.0005, min_blocks: int = 3) -> BlockModel:
    """Fit on labelled pages by the conditional likelihood of their label sequences.

    Features of fewer than ``min_blocks`` blocks are not used.  Blocks without
    a label count as other.  Without pages every block is main text.
    """
    read = [blocks for blocks in map(read_blocks, pages) if blocks]
    if not read:
        return BlockModel({}, 1.0, np.zeros((2, 2)))
    rows = [row for blocks in read for row in describe(blocks)]
    seen: dict[str, int] = {}
    for row in rows:
        for feature in row:
            seen[feature] = seen.get(feature, 0) + 1
    names = [feature for feature, n in seen.items() if n >= min_blocks]
    number = {feature: k for k, feature in enumerate(names)}
    held = [(k, number[f]) for k, row in enumerate(rows) for f in row if f in number]
    row, column = np.array(held).T
    size = np.array([len(blocks) for blocks in read])
    page = np.repeat(np.arange(len(read)), size)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(size) - size, size)
    label = np.zeros((len(read), size.max()), int)
    label[page, place] = [block.label == "main" for blocks in read for block in blocks]
    inside = np.arange(1, size.max())[None] < size[:, None]
    observed = np.zeros((2, 2))
    np.add.at(observed, (label[:, :-1][inside], label[:, 1:][inside]), 1)
    values, moments = np.zeros(len(names) + 5), np.zeros((2, len(names) + 5))
    for step in range(1, steps + 1):
        score = np.zeros(label.shape)
        score[page, place] = np.bincount(row, values[column], len(rows)) + values[-5]
        likely, pairs = _marginals(score, size, values[-4:].reshape(2, 2))
        error = (likely - label)[page, place]
        slope = np.concatenate(
            [np.bincount(column, error[row], len(names)), [error.sum()], (pairs - observed).ravel()]
        )
        slope = (slope + penalty * len(read) * values) / len(read)
        moments[0] += 0.1 * (slope - moments[0])
        moments[1] += 0.01 * (slope**2 - moments[1])
        spread = np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8
        values -= 0.1 * moments[0] / (1 - 0.9**step) / spread
    weights = dict(zip(names, values.tolist()))
    return BlockModel(weights, float(values[-5]), values[-4:].reshape(2, 2))


def train(labelled: DataFrame, max_pages: int = 1000) -> BlockModel:
    """Fit on at most ``max_pages`` rows of ``labelled`` (html), chosen by a hash of the page."""
    pages = labelled.where("html IS NOT NULL").select("html")
    chosen = pages.orderBy(F.xxhash64("html"), "html").limit(max_pages)
    return fit([page.html for page in chosen.collect()])


def main_text(model: BlockModel, page: str) -> str:
    """The main blocks of a page, one to a line."""
    blocks = read_blocks(page)
    if not blocks:
        return ""
    chosen = model.main_blocks(describe(blocks))
    return "\n".join(block.text for block, main in zip(blocks, chosen) if main)


def extract(pages: DataFrame, model: BlockModel) -> DataFrame:
    """``pages`` with their main ``text`` and its length ``n_chars`` in place of ``html``."""

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        texts = [main_text(model, page.as_py() or "") for page in column]
        return {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}

    return add_columns(pages, "html", "text string, n_chars long", compute)
