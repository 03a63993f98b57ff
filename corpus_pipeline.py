"""From raw documents to token ids, stage by stage.

``run`` applies the stages to the documents table: texts that fail the quality
rules go, then toxic ones, then all but one text of each group of similar
ones, then those that contain a benchmark item; the rest are encoded.  Each
stage's rows are written as Parquet under the shared checkpoint folder before
the next one reads them, so a lost executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimweave.llm import stages
from dimweave.session import new_work_dir
from dimweave.sources.tables import read_table

STAGES = [
    ("quality_rules", stages.keep_sound),
    ("toxicity", stages.keep_harmless),
    ("near_duplicates", stages.keep_one_of_similar),
    ("decontamination", stages.keep_unleaked),
    ("tokens", stages.to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the documents that every stage keeps."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
