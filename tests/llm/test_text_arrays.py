"""Word hashes do not depend on what else a slice holds."""

import pyarrow as pa

from dimweave.llm.text_arrays import slices


def hashes(texts, size):
    column = pa.array(["skipped", *texts])[1:]
    return [h for part in slices(column, size) for h in part.word_hashes.tolist()]


def test_equal_words_have_equal_hashes_anywhere():
    texts = ["a bc  a", None, "bc\ta é", "", "x" * 50 + " a"]
    whole = hashes(texts, 1 << 20)
    assert whole == hashes(texts, 1)
    a, bc, a2, bc2, a3, _, _, a4 = whole
    assert a == a2 == a3 == a4 and bc == bc2 and len(set(whole)) == 4


def test_windows_stay_within_texts():
    (part,) = slices(pa.array(["a b c", "b c", "a b c d"]))
    at, hashed = part.windows(3)
    assert at.tolist() == [0, 5, 6] and hashed[0] == hashed[1] != hashed[2]
