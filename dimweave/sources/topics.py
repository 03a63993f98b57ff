"""Streaming readers for the change-log topic and the rule change log.

Files: a folder of Parquet files with the topic's columns, read in arrival
order, or one table ``<name>.parquet`` of a folder, stored as a file or as a
folder of files.  Kafka: the topic's messages with the position that the
producer gave them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.streaming.store import is_folder, path_exists

CHANGE_SCHEMA = "seq bigint, kafka_ts timestamp, value binary"
RULE_LOG_SCHEMA = "seq bigint, value string"


def file_topic(
    spark: SparkSession,
    folder: str,
    schema: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder``, or of its table ``<name>.parquet`` if given."""
    reader = spark.readStream.schema(schema)
    if name is not None:
        table = os.path.join(folder, f"{name}.parquet")
        if is_folder(spark, table):
            folder = table
        else:
            reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    position: Column,
    starting: str = "latest",
    group_id_prefix: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Stream a Kafka topic as ``(seq, kafka_ts, value binary)``.

    ``position`` gives each message's place in the capture log from the
    topic's columns (``key``, ``value``, ``headers`` and so on).  Changes are
    routed by comparing it with the rule log's, so both topics must carry
    positions of one numbering; offsets of two topics are none.  ``starting``
    is ``latest`` (the live job) or ``earliest`` (a replay).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "true")
    )
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    frame = reader.load()
    return frame.select(
        position.cast("bigint").alias("seq"), F.col("timestamp").alias("kafka_ts"), F.col("value")
    )


def from_latest(
    spark: SparkSession, folder: str, schema: str, start: str, name: str | None = None
) -> DataFrame:
    """Stream the messages of files that were not there at the first start.

    The files present then are listed once in the folder ``start``, which
    belongs beside the stream's checkpoint.  A restart uses that list, so what
    arrived while the job was down is read, as is any late message.
    """
    if not path_exists(spark, os.path.join(start, "_SUCCESS")):
        source = folder if name is None else os.path.join(folder, f"{name}.parquet")
        present = spark.read.schema(schema).parquet(source)
        files = present.select(F.col("_metadata.file_path").alias("_file")).distinct()
        files.write.mode("overwrite").parquet(start)
    stream = file_topic(spark, folder, schema, name).select("*", F.col("_metadata.file_path").alias("_file"))
    return stream.join(spark.read.schema("_file string").parquet(start), "_file", "left_anti").drop("_file")
