"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the merges produce.  It
starts with one state and an arc for each byte, and takes the merges in order.
The gadget for a merge of ``u`` and ``v`` into ``t`` adds an arc ``t`` beside
each path ``u v`` and then removes that path: the state after ``u`` is split
so that only there no ``v`` follows.  Which tokens may follow which is kept as
a table of bits, with one row for each state and one column for each class of
tokens that have arcs at the same states.

Every prefix of a word has one accepted path, so a word is encoded from left
to right: an arc whose label continues the word and which the table allows
gives the last token of a longer prefix.  Many words advance at once.
Decoding emits the arcs' labels.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np
import regex

# The split pattern that byte-level vocabularies of this kind are made for.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_WORD = 256


def byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass
class Labels:
    data: np.ndarray  # bytes of all labels, end to end
    bounds: np.ndarray  # by token: where its label begins


@dataclass
class Automaton:
    state: np.ndarray  # by token: the state that its arcs lead to
    column: np.ndarray  # by token: its column in ``allowed``
    allowed: np.ndarray  # states x columns, eight columns to a byte
    child: np.ndarray  # trie of the labels: inner node x byte; 0 if there is none
    label_at: np.ndarray  # by trie node: the token with this label, or -1
    labels: Labels
    special: dict[str, int]

    def follows(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether the automaton has an arc ``token`` after ``before`` (-1 at a word's start)."""
        column = self.column[token]
        bits = self.allowed[self.state[before], column >> 3] >> (column & 7)
        return ((bits & 1) == 1) | (before < 0)


def _states(n: int, merges: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """State and column of each token, and the table, from the merges in order."""
    made = {t for _, _, t in merges}
    state, column = np.zeros(n, np.int32), np.zeros(n, np.int32)
    in_state, in_column = [n - len(made)], [n - len(made)]
    allowed = np.zeros((1024, 128), np.uint8)
    allowed[0, 0] = 1
    for u, v, t in merges:
        state[t], column[t] = state[v], column[u]
        in_state[state[t]] += 1
        in_column[column[t]] += 1
        # Of three u in a row the first two merge, so u is not followed by uu either.
        for after in (v, t) if u == v else (v,):
            if in_state[state[u]] > 1:
                if len(in_state) == len(allowed):
                    allowed = np.concatenate([allowed, np.zeros_like(allowed)])
                allowed[len(in_state)] = allowed[state[u]]
                in_state[state[u]] -= 1
                state[u] = len(in_state)
                in_state.append(1)
            if in_column[column[after]] > 1:
                old, new = column[after], len(in_column)
                if new >> 3 == allowed.shape[1]:
                    allowed = np.hstack([allowed, np.zeros_like(allowed)])
                rows = slice(0, len(in_state))
                bit = (allowed[rows, old >> 3] >> (old & 7)) & 1
                allowed[rows, new >> 3] |= (bit << (new & 7)).astype(np.uint8)
                in_column[old] -= 1
                column[after] = new
                in_column.append(1)
            at = column[after]
            allowed[state[u], at >> 3] &= np.uint8(0xFF ^ (1 << (at & 7)))
    return state, column, allowed[: len(in_state), : (len(in_column) + 7) // 8].copy()


def compile_automaton(path: str) -> Automaton:
    """The automaton of a byte-level BPE vocabulary in a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    vocab = whole["model"]["vocab"]
    special = {x["content"]: x["id"] for x in whole["added_tokens"]}
    n = max([*vocab.values(), *special.values()]) + 1
    to_byte = byte_of_char()
    label = [b""] * n
    for text, token in vocab.items():
        label[token] = bytes(to_byte[c] for c in text)
    merges = [m.split(" ") if isinstance(m, str) else m for m in whole["model"]["merges"]]
    merged = [(vocab[u], vocab[v], vocab[u + v]) for u, v in merges]
    state, column, allowed = _states(n, merged)
    nodes = {x[:k] for x in label for k in range(1, len(x) + 1)}
    inner = {x[:-1] for x in nodes} | {b""}
    number = {prefix: k for k, prefix in enumerate([*sorted(inner), *sorted(nodes - inner)])}
    # The last row, without children, stands for all leaves.
    child = np.zeros((len(inner) + 1, 256), np.int32)
    for prefix, k in number.items():
        if prefix:
            child[number[prefix[:-1]], prefix[-1]] = k
    label_at = np.full(len(number), -1, np.int32)
    for token, own in enumerate(label):
        if own:
            label_at[number[own]] = token
    for text, token in special.items():
        label[token] = text.encode()
    bounds = np.zeros(n + 1, np.int64)
    bounds[1:] = np.cumsum([len(x) for x in label])
    labels = Labels(np.frombuffer(b"".join(label), np.uint8), bounds)
    return Automaton(state, column, allowed, child, label_at, labels, special)


def _encode_long(automaton: Automaton, word: bytes) -> np.ndarray:
    """One word of any length, with the same steps."""
    last = [-1] * (len(word) + 1)
    child, label_at = automaton.child, automaton.label_at
    for at in range(len(word)):
        node = 0
        for end in range(at, len(word)):
            node = child[min(node, len(child) - 1), word[end]]
            if not node:
                break
            token = label_at[node]
            if token >= 0 and automaton.follows(last[at], token):
                last[end + 1] = token
    ids, end, bounds = [], len(word), automaton.labels.bounds
    while end:
        ids.append(last[end])
        end -= int(bounds[ids[-1] + 1] - bounds[ids[-1]])
    return np.array(ids[::-1], np.int32)


def encode_words(automaton: Automaton, words: list[bytes]) -> list[bytes]:
    """Each word's token ids, as the bytes of an int32 array."""
    out = [b""] * len(words)
    for k, word in enumerate(words):
        if len(word) > LONG_WORD:
            out[k] = _encode_long(automaton, word).tobytes()
    short = [k for k, word in enumerate(words) if 0 < len(word) <= LONG_WORD]
    short.sort(key=lambda k: -len(words[k]))
    if not short:
        return out
    size = np.array([len(words[k]) for k in short])
    # A zero byte after each word leaves room for the state at its end.
    data = np.frombuffer(b"\0".join([words[k] for k in short]) + b"\0", np.uint8)
    first = np.cumsum(size + 1) - size - 1
    last, tokens = np.full(len(data), -1, np.int32), np.zeros(len(data), np.int32)
    leaf = len(automaton.child) - 1
    for step in range(size[0]):
        active = int(np.searchsorted(-size, -step))
        at, end = first[:active] + step, first[:active] + size[:active]
        before, depth = last[at], tokens[at] + 1
        node, here = np.zeros(active, np.int32), at
        while len(here):
            node = automaton.child[np.minimum(node, leaf), data[here]]
            here = here + 1
            token = automaton.label_at[node]
            good = np.flatnonzero((node > 0) & (token >= 0))
            good = good[automaton.follows(before[good], token[good])]
            last[here[good]], tokens[here[good]] = token[good], depth[good]
            on = np.flatnonzero((node > 0) & (here < end))
            node, here, end, before, depth = node[on], here[on], end[on], before[on], depth[on]
    count = tokens[first + size]
    ends = np.cumsum(count)
    ids = np.zeros(ends[-1], np.int32)
    length = np.diff(automaton.labels.bounds)
    at, slot, left = first + size, ends - 1, count
    while len(at):
        ids[slot] = last[at]
        on = np.flatnonzero(left > 1)
        at, slot, left = (at - length[last[at]])[on], slot[on] - 1, left[on] - 1
    flat, ends = ids.tobytes(), (4 * ends).tolist()
    for k, start, end in zip(short, [0, *ends], ends):
        out[k] = flat[start:end]
    return out


class Encoder:
    """Encodes texts; words seen before are looked up, in a memory of bounded size."""

    def __init__(self, automaton: Automaton, remembered: int = 200_000):
        self.automaton = automaton
        self.remembered = remembered
        self.special = {x: np.int32(k).tobytes() for x, k in automaton.special.items()}
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(names)})") if names else None
        self.find = regex.compile(SPLIT).findall
        self.known = dict(self.special)

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens stand alone."""
        if self.cut is None or not self.cut.search(text):
            return self.find(text)
        parts = self.cut.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self.find(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids, as the bytes of an int32 array."""
        split = [self.split(text) for text in texts]
        if len(self.known) > self.remembered:
            self.known = dict(self.special)
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, encode_words(self.automaton, [w.encode() for w in new])))
        return [b"".join([self.known[word] for word in words]) for words in split]


def decode(labels: Labels, ids: np.ndarray) -> bytes:
    """The labels of the tokens end to end."""
    starts = labels.bounds[ids]
    sizes = labels.bounds[ids + 1] - starts
    ends = np.cumsum(sizes)
    at = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    return labels.data[at].tobytes()
