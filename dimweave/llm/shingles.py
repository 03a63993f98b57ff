"""Sets of word shingles, their MinHash signatures, and exact similarities of many sets at once."""

from __future__ import annotations

import numpy as np

from dimweave.llm.text_arrays import Texts, mix


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of each text, sorted, end to end, and where each set ends.

    A text with words but fewer than ``size`` has one shingle of all its words.
    """
    at, hashed = texts.windows(size)
    counts = np.bincount(texts.text_of_word[at], minlength=len(texts))
    words = texts.word_bounds
    sets = []
    for k, (start, n) in enumerate(zip((np.cumsum(counts) - counts).tolist(), counts.tolist())):
        own = np.sort(hashed[start : start + n])
        if not n and words[k + 1] > words[k]:
            short = texts.word_hashes[words[k] : words[k + 1]]
            spread = short * np.arange(1, 2 * len(short), 2, dtype=np.uint64)
            own = mix(spread.sum(keepdims=True, dtype=np.uint64) + np.uint64(len(short)))
        sets.append(own[np.diff(own, prepend=own[:1] ^ np.uint64(1)) != 0])
    ends = np.cumsum([len(own) for own in sets])
    return np.concatenate([np.zeros(0, np.uint64), *sets]), ends


def digests(shingles: np.ndarray, ends: np.ndarray) -> list[bytes | None]:
    """A 16-byte digest of each set; null for an empty one."""
    sums = []
    for salt in (0x243F6A8885A308D3, 0x13198A2E03707344):
        summed = np.zeros(len(shingles) + 1, np.uint64)
        np.cumsum(mix(shingles ^ np.uint64(salt)), out=summed[1:])
        sums.append(np.diff(summed[ends], prepend=np.uint64(0)))
    sizes = np.diff(ends, prepend=0)
    packed = np.stack(sums, 1).tobytes()
    return [packed[16 * k : 16 * k + 16] if n else None for k, n in enumerate(sizes.tolist())]


def signatures(shingles: np.ndarray, ends: np.ndarray, n: int, seed: int = 1) -> np.ndarray:
    """``n`` MinHash values of each set that is not empty."""
    starts = np.concatenate([[0], ends])[:-1]
    starts = starts[ends > starts]
    draw = np.random.default_rng(seed)
    factors = draw.integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = draw.integers(0, 1 << 32, n, np.uint32)
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(starts), n), np.uint32)
    if len(starts):
        for k in range(n):
            out[:, k] = np.minimum.reduceat(small * factors[k] + offsets[k], starts)
    return out


def overlaps(sets: list[np.ndarray], step: int = 4096) -> np.ndarray:
    """The number of shingles that each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    every, number, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1
    column = (np.cumsum(shared) - 1)[number]
    owner, column = owner[shared[number]], column[shared[number]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), step):
        part = slice(*np.searchsorted(column, [first, first + step]))
        there = np.zeros((len(sets), step), np.float32)
        there[owner[part], column[part] - first] = 1
        common += there @ there.T
    common[np.diag_indices(len(sets))] = [len(own) for own in sets]
    return common
