"""Texts as NumPy arrays: words, word hashes and n-word hashes without a loop per word.

The functions take the UTF-8 bytes of many texts laid end to end and work on
all of them at once.  ``slices`` cuts an Arrow column into runs of texts of
about a megabyte, so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.ones(1, np.uint64)

# Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base modulo 2**64, kept between calls."""
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), _BASE, np.uint64)
        steps[0] = 1
        _POWERS = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Texts ``first`` to ``first + len(self)`` of a column, as bytes laid end to end."""

    first: int
    data: np.ndarray
    bounds: np.ndarray  # len(self) + 1 byte positions

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def space(self) -> np.ndarray:
        return IS_SPACE[self.data]

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before = np.empty(len(self.data) + 1, bool)
        before[0] = True
        before[1:] = self.space
        after = np.ones(len(self.data) + 1, bool)
        after[:-1] = self.space
        word = ~self.space
        starts = np.flatnonzero(word & (before[:-1] | edge[:-1]))
        ends = np.flatnonzero(word & (after[1:] | edge[1:])) + 1
        return starts, ends

    @property
    def starts(self) -> np.ndarray:
        """Byte position of each word's first byte."""
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        return self._edges[1]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Words before each text and, last, all of them."""
        return np.searchsorted(self.starts, self.bounds)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.word_bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        n = len(self.data)
        power = powers(n + 1)
        summed = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * power[:n], out=summed[1:])
        # Times base**-start, so that the hash doesn't depend on where a span lies.
        back = np.uint64(pow(int(_BASE), -n, 1 << 64))
        return mix((summed[ends] - summed[starts]) * power[n - starts] * back)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        n = len(self.word_hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text_of_word[:n] == self.text_of_word[size - 1 :])
        hashed = np.zeros(n, np.uint64)
        for k in range(size):
            hashed = hashed * _BASE + self.word_hashes[k : k + n]
        return at, mix(hashed[at])

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Flagged bytes in each text."""
        summed = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=summed[1:])
        return np.diff(summed[self.bounds])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per text of one value for each word."""
        summed = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=summed[1:])
        return np.diff(summed[self.word_bounds])


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Runs of consecutive texts of at most ``size`` bytes, or one longer text; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        own = bounds[first : last + 1]
        yield Texts(first, data[own[0] : own[-1]], own - own[0])
        first = last


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` occur more than once."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out
