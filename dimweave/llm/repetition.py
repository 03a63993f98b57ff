"""Quality rules on a text's own repetition, found with a suffix array over its words.

Base rules count words, symbols, repeated lines and words in repeated 5-word
windows.  The method then sorts the suffixes that start with a repeated
window, takes the longest common prefix of neighbours (the LCP intervals of
the suffix array, whose tops are the maximal repeated substrings), unites the
spans of long repeats, and limits their share of the words and the longest
repeat.  So a passage that is pasted in twice counts for more than the phrases
that any text repeats.

A null text counts as empty.  A text without words has zero counts and fails.
Equal rows get equal results; other columns are kept as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimweave.llm.tables import add_columns
from dimweave.llm.text_arrays import Texts, mix, repeated, slices

WINDOW = 5
# Repeats of so many words are long: labelled good texts hold none.
LONG_REPEAT = 15
SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_words long, long_repeat_words long, longest_repeat long, base_failed boolean, kept boolean"
)

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of the rows with these columns, first column most significant."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        ranked = key[order]
        new[1:] |= ranked[1:] != ranked[:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def repeats(texts: Texts, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """First word of each repeated ``size``-word window and length of the longest repeat there.

    A suffix that shares ``size`` words or more with another starts with a
    repeated window, so the suffix array holds only these and the few places
    where repeats end.  Prefix doubling sorts it; the rank tables of the
    doublings then give the longest common prefix of neighbours.
    """
    at, hashed = texts.windows(size)
    text = np.append(texts.text_of_word, -1)
    own = mix(hashed ^ (text[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
    at = at[repeated(own)]
    if not len(at):
        return at, at
    last = len(text) - 1
    held = np.zeros(last + size + 1, bool)
    for k in range(size + 1):
        held[at + k] = True
    suffixes = np.flatnonzero(held[:last])
    place = np.full(last + 1, -1, np.int64)
    place[suffixes] = np.arange(len(suffixes))
    words = np.append(texts.word_hashes, np.uint64(0))

    def word(k: np.ndarray | int) -> np.ndarray:
        """The word ``k`` places on from each suffix; 0 beyond its text."""
        then = np.minimum(suffixes + k, last)
        return np.where(text[then] == text[suffixes], words[then], np.uint64(0))

    levels, length = [_ranks(text[suffixes], *(word(k) for k in range(size)))], size
    while levels[-1].max() + 1 < len(suffixes):
        ahead = place[np.minimum(suffixes + length, last)]
        levels.append(_ranks(levels[-1], np.where(ahead >= 0, levels[-1][ahead], -1)))
        length *= 2
    order = np.argsort(levels[-1])
    left, right = suffixes[order[:-1]], suffixes[order[1:]]
    common = np.zeros(len(left), np.int64)
    for level in reversed(range(len(levels))):
        a, b = place[np.minimum(left + common, last)], place[np.minimum(right + common, last)]
        same = (a >= 0) & (b >= 0) & (levels[level][a] == levels[level][b])
        common += np.where(same, size << level, 0)
    going = common > 0
    for _ in range(size - 1):
        a, b = np.minimum(left + common, last), np.minimum(right + common, last)
        going &= (words[a] == words[b]) & (text[a] == text[left]) & (text[b] == text[right])
        common += going
    longest = np.zeros(len(suffixes), np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return at, longest[place[at]]


def _covered(at: np.ndarray, length: np.ndarray, n_words: int) -> np.ndarray:
    """Which words lie in one of the spans."""
    steps = np.bincount(at, minlength=n_words + 1) - np.bincount(at + length, minlength=n_words + 1)
    return np.cumsum(steps)[:n_words] > 0


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    feeds = texts.data == 10
    cuts = np.flatnonzero(feeds)
    starts = np.union1d(texts.bounds[:-1], cuts + 1)
    starts = starts[starts < len(texts.data)]
    text = np.searchsorted(texts.bounds, starts, "right") - 1
    ends = np.append(starts[1:], len(texts.data))[: len(starts)]
    ends = ends - feeds[ends - 1]
    worded = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends, text = starts[worded], ends[worded], text[worded]
    keys = np.stack([text.astype(np.uint64), texts.hashes(starts, ends)])
    kinds = np.unique(keys, axis=1)[0].astype(np.int64) if len(text) else text
    return np.bincount(text, minlength=len(texts)) - np.bincount(kinds, minlength=len(texts))


def measure(texts: Texts, max_covered: float, max_repeat: int) -> dict[str, np.ndarray]:
    """The counts and verdicts of each text, by column name."""
    n_words = np.diff(texts.word_bounds)
    letters = (texts.data & 0xC0) != 0x80
    at, longest = repeats(texts)
    total = len(texts.word_hashes)
    in_windows = _covered(at, np.full(len(at), WINDOW), total)
    in_repeats = _covered(at, longest, total)
    long = longest >= LONG_REPEAT
    in_long = _covered(at[long], longest[long], total)
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, texts.text_of_word[at], longest)
    out = {
        "n_words": n_words,
        "word_chars": texts.count(letters & ~texts.space),
        "n_symbols": texts.count(IS_SYMBOL[texts.data]),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": texts.per_text(in_windows),
        "covered_words": texts.per_text(in_repeats),
        "long_repeat_words": texts.per_text(in_long),
        "longest_repeat": top,
    }
    failed = (n_words < 10) | (100 * out["n_repeat_words"] > 20 * n_words)
    repetitive = (out["long_repeat_words"] > max_covered * n_words) | (top > max_repeat)
    return out | {"base_failed": failed, "kept": ~failed & ~repetitive}


def quality_rules(
    documents: DataFrame, max_covered: float = 0.1, max_repeat: int = 100
) -> DataFrame:
    """``documents`` with counts and verdicts in place of ``text``.

    ``kept`` is false if a base rule fails, if repeats of ``LONG_REPEAT`` words
    or more cover over ``max_covered`` of the words, or if one repeat is over
    ``max_repeat`` words.
    """

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        parts = [measure(texts, max_covered, max_repeat) for texts in slices(column)]
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return {name: pa.array(np.concatenate([part[name] for part in parts])) for name in names}

    return add_columns(documents, "text", SCHEMA, compute)
