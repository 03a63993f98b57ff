"""Token ids of whole texts, and texts back from token ids, with a byte-level BPE vocabulary.

``encode`` adds the ids of each text as ``ids``; a null or empty text has
none.  ``decode`` turns ``ids`` back into text; null ids give an empty text,
and bytes that are not valid UTF-8 become U+FFFD.  Equal texts get equal ids.
The size of the automaton and of its labels depends on the vocabulary alone, so
both are broadcast; decoding needs the labels only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from dimweave.llm import bpe_automaton
from dimweave.llm.bpe_automaton import Automaton, Encoder, Labels
from dimweave.llm.tables import add_columns
from dimweave.llm.text_arrays import slices


def encode(documents: DataFrame, automaton: Broadcast[Automaton]) -> DataFrame:
    """``documents`` with ``n_tokens`` and ``ids`` in place of ``text``."""
    encoders: list[Encoder] = []  # one for each task

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        if not encoders:
            encoders.append(Encoder(automaton.value))
        ids = [b""]
        for part in slices(column):
            texts = column.slice(part.first, len(part)).to_pylist()
            ids += encoders[0].encode([text or "" for text in texts])
        ends = np.cumsum([len(own) // 4 for own in ids])
        flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
        return {
            "n_tokens": pa.array(np.diff(ends)),
            "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat),
        }

    return add_columns(documents, "text", "n_tokens long, ids array<int>", compute)


def decode(tokens: DataFrame, labels: Broadcast[Labels]) -> DataFrame:
    """``tokens`` with the decoded ``text`` in place of ``ids``."""

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        texts = []
        for ids in column:
            own = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
            texts.append(bpe_automaton.decode(labels.value, own).decode("utf-8", "replace"))
        return {"text": pa.array(texts, pa.string())}

    return add_columns(tokens, "ids", "text string", compute)
