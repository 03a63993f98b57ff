"""Encoding and decoding against the tokenizers library on texts built here."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dimweave.llm import bpe, bpe_automaton

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def automaton():
    return bpe_automaton.compile_automaton(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(max_size=40),
            st.text("aehtino' \n.,=-1", max_size=80),
            st.builds("{0}<|endoftext|>{0}".format, st.text(" ab", max_size=5)),
        ),
        max_size=5,
    )
)
def test_ids_equal_the_librarys(automaton, library, texts):
    got = bpe_automaton.Encoder(automaton, remembered=20).encode(texts)
    want = library.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, np.int32).tolist() for ids in got] == [x.ids for x in want]


def test_long_runs(automaton, library):
    texts = ["a" * 5000, "=" * 700, " " * 900 + "x", "theatheat" * 300]
    got = bpe_automaton.Encoder(automaton).encode(texts)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text).ids


def test_round_trip_and_odd_rows(spark, automaton):
    texts = ["Ünder  the\n\nsea 🙂", None, "", "same", "same", "a<|endoftext|>b"]
    docs = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, IDS int")
    shared, labels = map(spark.sparkContext.broadcast, (automaton, automaton.labels))
    tokens = bpe.encode(docs, shared)
    assert tokens.columns == ["n_tokens", "ids"]
    assert sorted(r.text for r in bpe.decode(tokens, labels).collect()) == sorted(
        t or "" for t in texts
    )
    assert bpe.encode(docs.limit(0), shared).count() == 0
