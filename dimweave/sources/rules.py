"""Readers for the routing rule table at start-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimweave.operators.rules import rule_snapshot


def rule_snapshot_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict | None = None
) -> DataFrame:
    """Read the rule table from a database over JDBC, bound to rule records.

    Connection details (URL, user, password, driver) come from the caller;
    extra columns of the table are ignored.
    """
    return rule_snapshot(spark.read.jdbc(url, table, properties=properties or {}))
