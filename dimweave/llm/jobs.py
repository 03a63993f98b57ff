"""Corpus jobs over a folder of tables: each reads whole tables and returns a DataFrame.

Tables: ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm import (
    bpe,
    decontamination,
    importance,
    jaccard_join,
    piece_counts,
    quality_ranking,
    repetition,
    sharding,
    toxicity,
    url_rules,
)
from dimweave.llm.bpe_automaton import compile_automaton
from dimweave.sources.tables import read_table


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of one fold in four are held out of the fitting."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = toxicity.train(docs, labels.where(_fold(4) != 2))
    held = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), "text")
    return toxicity.score_toxicity(held, model)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; labels of one fold in three are held out of the fitting."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = quality_ranking.train(docs, labels.where(_fold(3) != 1))
    held = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), "text")
    return quality_ranking.score_quality(held, model)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, repetition and the resulting verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repetition.quality_rules(docs)


def tokenizer(name: str) -> str:
    """The path of a file in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    automaton = compile_automaton(tokenizer("byte_bpe_50k.json"))
    share = spark.sparkContext.broadcast
    tokens = bpe.encode(docs, share(automaton))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = tokens.select("doc_id", "n_tokens", F.sha2(listed, 256).alias("ids_sha256"), "ids")
    return bpe.decode(digests, share(automaton.labels)).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def piece_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match pieces of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    automaton = piece_counts.build(piece_counts.read_pieces(tokenizer("piece_bpe_32k.model")))
    return piece_counts.add_piece_counts(docs, spark.sparkContext.broadcast(automaton))


URL_RULES = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    judged = url_rules.judge_urls(pages, spark.sql(URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a shuffle into eight shards of equal row counts."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, ["doc_id", "text_crc32", "size"], 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its class of similar documents and the number it is linked to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return jaccard_join.join_similar(docs).select("doc_id", "class_id", "n_links")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how similar the passage is."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark's words, and the rank of those drawn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return importance.resample(docs, read_table(spark, folder, "benchmark").select("text"), pairs=False)
