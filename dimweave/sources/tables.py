"""Batch readers for the tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change-log topic as ``(seq, kafka_ts, value binary)``."""
    return read_table(spark, folder, "db_changes").select("seq", "kafka_ts", "value")


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rule table as read at start-up."""
    return read_table(spark, folder, "dim_rules")


def read_rule_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change-capture log of the rule table as ``(seq, value string)``."""
    return read_table(spark, folder, "rule_changes").select("seq", "value")
