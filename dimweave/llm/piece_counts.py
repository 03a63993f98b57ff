"""Token counts by greedy longest match, in one pass and without building the pieces.

The automaton is the trie of a vocabulary's pieces.  Where a text leaves the
trie, the failure link of the node reached leads to the node for what remains
after its longest pieces have been taken, and the number of these pieces is
known beforehand.  Both are worked out for every node and byte, so each byte
of a word costs one lookup.

Words are runs without white space; each begins with the vocabulary's word
mark.  A character that no piece has counts one piece for each of its bytes.
A null or empty text, or one of white space, has no pieces.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from dimweave.llm.tables import add_columns
from dimweave.llm.text_arrays import Texts, slices

WORD_MARK = "▁"
LONG_WORD = 256


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a SentencePiece model as UTF-8; control pieces are left out."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = []
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if not (model.is_control(k) or model.is_unknown(k)):
            byte = re.fullmatch("<0x(..)>", piece)
            pieces.append(bytes([int(byte[1], 16)]) if byte else piece.encode())
    return pieces


@dataclass
class PieceAutomaton:
    step: np.ndarray  # by node and byte: the next node times 256, plus the pieces taken
    rest: np.ndarray  # by node: the pieces left to take where a word ends

    def walk(self, node: int, word: bytes) -> tuple[int, int]:
        """The node after these bytes and the pieces taken on the way."""
        taken = 0
        for byte in word:
            node, popped = divmod(int(self.step[node, byte]), 256)
            taken += popped
        return node, taken


def build(pieces: list[bytes]) -> PieceAutomaton:
    """The automaton of these pieces and all single bytes."""
    vocabulary = {*pieces, *(bytes([b]) for b in range(256))} - {b""}
    if max(map(len, vocabulary)) > 255:
        raise ValueError("pieces of over 255 bytes are not supported")
    prefixes = {piece[:k] for piece in vocabulary for k in range(len(piece) + 1)}
    nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
    number = {prefix: k for k, prefix in enumerate(nodes)}
    children: list[list[int]] = [[] for _ in nodes]
    for k, prefix in enumerate(nodes[1:], 1):
        children[number[prefix[:-1]]].append(k)
    step = np.zeros((len(nodes), 256), np.int32)
    link, popped, rest = ([0] * len(nodes) for _ in range(3))
    for k, prefix in enumerate(nodes):
        if prefix in vocabulary:
            popped[k] = 1
        elif prefix:
            parent = number[prefix[:-1]]
            link[k], more = divmod(int(step[link[parent], prefix[-1]]), 256)
            popped[k] = popped[parent] + more
        if prefix:
            rest[k] = popped[k] + rest[link[k]]
            step[k] = step[link[k]] + popped[k]
        for child in children[k]:
            step[k, nodes[child][-1]] = child * 256
    return PieceAutomaton(step, np.array(rest))


def count_pieces(automaton: PieceAutomaton, texts: Texts) -> np.ndarray:
    """The pieces of each text."""
    starts, sizes = texts.starts, texts.ends - texts.starts
    node, taken = automaton.walk(0, WORD_MARK.encode())
    counts = np.zeros(len(starts), np.int64)
    for k in np.flatnonzero(sizes > LONG_WORD):
        end, more = automaton.walk(node, texts.data[starts[k] : texts.ends[k]].tobytes())
        counts[k] = taken + more + automaton.rest[end]
    short = np.flatnonzero(sizes <= LONG_WORD)
    short = short[np.argsort(-sizes[short], kind="stable")]
    at, size = starts[short], sizes[short]
    nodes, found = np.full(len(short), node), np.full(len(short), taken)
    for k in range(size[0] if len(size) else 0):
        active = int(np.searchsorted(-size, -k))
        step = automaton.step[nodes[:active], texts.data[at[:active] + k]]
        nodes[:active] = step >> 8
        found[:active] += step & 255
    counts[short] = found + automaton.rest[nodes]
    return texts.per_text(counts)


def add_piece_counts(documents: DataFrame, automaton: Broadcast[PieceAutomaton]) -> DataFrame:
    """``documents`` with ``n_words`` and ``n_pieces`` in place of ``text``."""

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        words, pieces = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for texts in slices(column):
            words.append(np.diff(texts.word_bounds))
            pieces.append(count_pieces(automaton.value, texts))
        made = {"n_words": words, "n_pieces": pieces}
        return {name: pa.array(np.concatenate(parts)) for name, parts in made.items()}

    return add_columns(documents, "text", "n_words long, n_pieces long", compute)
