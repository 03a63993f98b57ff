"""Corpus jobs and the whole pipeline on a small folder of tables, against plain Python."""

import hashlib
import random
from zlib import crc32

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dimweave.llm import jobs

WORDS = "river stone garden window paper summer letter bridge".split()


def story(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(n))


# Made-up insults, only for this test.
INSULTS = " blurghead snurgface"
LEAK, COPY, NEAR, JUNK = 200, 201, 202, 203
TEXTS = {k: story(k) + (INSULTS if k % 2 else "") for k in range(80)} | {
    LEAK: f"{story(1000)} {story(999, 30)} {story(1001)}",
    COPY: story(0),
    NEAR: story(2) + " end",
    JUNK: "so so " * 40,
    204: None,
    205: "",
    206: "Été\n東京  naïve 🙂\t",
}


def write(spark, folder, flip=lambda doc_id: False):
    """The tables; the labels of documents that ``flip`` names are the wrong way round."""
    labels = [(k, k % 2 ^ flip(k), k % 2 ^ flip(k)) for k in range(80)]
    tables = {
        "documents": (list(TEXTS.items()), "doc_id long, text string"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, story(999, 30))], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(jobs.tokenizer("byte_bpe_50k.json"))
    found.no_truncation()
    found.no_padding()
    return found


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job, folds, held, limit", [(jobs.toxicity_scores, 4, 2, 0.3), (jobs.quality_scores, 3, 1, 0.5)]
)
def test_scores_do_not_depend_on_held_out_labels(spark, folder, tmp_path, job, folds, held, limit):
    def is_held(doc_id):
        return crc32(str(doc_id).encode()) % folds == held

    rows = {row.doc_id: row for row in job(spark, folder).collect()}
    assert {k: row.held_out for k, row in rows.items()} == {k: is_held(k) for k in TEXTS}
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= limit) for row in rows.values())
    assert all(rows[k].predicted == k % 2 for k in range(80))
    other = job(spark, write(spark, tmp_path / "flipped", is_held)).collect()
    assert {row.doc_id: row.score for row in other} == pytest.approx({k: row.score for k, row in rows.items()})


def test_token_digests(spark, folder, library):
    want = []
    for doc_id, text in TEXTS.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(decoded)))
    assert sorted(map(tuple, jobs.token_digests(spark, folder).collect())) == want


def test_document_shards(spark, folder):
    rows = jobs.document_shards(spark, folder).collect()
    encoded = {k: (text or "").encode() for k, text in TEXTS.items()}
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        k: (len(data) + 1, crc32(data)) for k, data in encoded.items()
    }
    shards = [sorted(row.slot for row in rows if row.shard == k) for k in range(8)]
    assert all(slots == list(range(len(slots))) for slots in shards)
    assert sum(map(len, shards)) == len(TEXTS) and max(map(len, shards)) - min(map(len, shards)) <= 1


def test_pipeline_keeps_and_encodes_clean_documents(spark, folder, library):
    rows = {row.doc_id: row.ids for row in corpus_pipeline.run(spark, folder).collect()}
    # Toxic, leaked, copied and repetitive documents go, and so do those without enough words.
    assert rows == {k: library.encode(TEXTS[k], add_special_tokens=False).ids for k in range(0, 80, 2)}
