"""Stages of a corpus pipeline: each takes documents and returns those it keeps.

A stage gets ``(spark, docs, folder)``; ``folder`` holds the tables that it
needs besides the documents.  All but the last return the columns of ``docs``.
Rows with a null or empty text fail the quality rules and so go first; a later
stage keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimweave.llm import bpe, decontamination, jaccard_join, repetition, toxicity
from dimweave.llm.bpe_automaton import compile_automaton
from dimweave.llm.jobs import tokenizer
from dimweave.llm.tables import join_null_safe
from dimweave.sources.tables import read_table


def _with_text(docs: DataFrame) -> DataFrame:
    """``docs`` in one struct column beside a copy of the text, which a stage uses up."""
    return docs.select(F.struct(*(f"`{name}`" for name in docs.columns)).alias("_document"), "text")


def keep_sound(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return repetition.quality_rules(_with_text(docs)).where("kept").select("_document.*")


def keep_harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents not judged toxic by a model trained on their labels."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(_with_text(docs), model).where("predicted = 0").select("_document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones: that with the least doc_id.

    A document without an id stays only if none of its group has one.
    """
    found = jaccard_join.join_similar(docs)
    firsts = found.where(F.col("first")).select("doc_id", "text_hash", "n_links").distinct()
    hashed = _with_text(docs).select("_document", "_document.doc_id", F.xxhash64("text").alias("text_hash"))
    # Rows may repeat; one of them is enough.  Without ids, texts without words are no repeats.
    turn = F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy(F.lit(0)))
    kept = join_null_safe(hashed, firsts, ["doc_id", "text_hash"]).withColumn("turn", turn)
    return kept.where("turn = 1 OR (doc_id IS NULL AND n_links = 0)").select("_document.*")


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that contain no benchmark item, with or without an id."""
    # Told apart by their texts, since ids may be null.
    text = F.xxhash64("text").alias("doc_id")
    leaks = decontamination.find_leaks(docs.select(text, "text"), read_table(spark, folder, "benchmark"))
    hashed = _with_text(docs).select("_document", text)
    return hashed.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select("_document.*")


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    automaton = compile_automaton(tokenizer("byte_bpe_50k.json"))
    return bpe.encode(docs.select("doc_id", "text"), spark.sparkContext.broadcast(automaton))
