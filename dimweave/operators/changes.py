"""Decoding, parsing and validation of change-log messages.

Input is the raw topic ``(seq, kafka_ts, value binary)``.  ``seq`` is the
position in the capture log; copies of one message share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimweave.functions.json_text import parse_messages

# Change kinds that touch a dimension row; markers and DDL are not row changes.
ROW_CHANGE_TYPES = ["insert", "update", "delete", "bootstrap-insert"]

DEFAULT_DATABASE = "shop"


def decoded_text(value: Column) -> Column:
    """UTF-8 text of message bytes; each invalid sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_values(changes: DataFrame) -> DataFrame:
    """Messages as text, null messages (tombstones) dropped."""
    return changes.where(F.col("value").isNotNull()).select(
        "seq", "kafka_ts", decoded_text(F.col("value")).alias("value")
    )


# Most messages that one task parses: it sorts all the cells it makes of them in memory.
MESSAGES_PER_TASK = 100_000


def tasks_for(frame: DataFrame, per_task: int = MESSAGES_PER_TASK) -> int:
    """How many tasks get about ``per_task`` rows each, and at least one per core.

    ``frame`` is counted, so it should be stored or read from files.
    """
    return max(frame.sparkSession.sparkContext.defaultParallelism, -(-frame.count() // per_task))


def spread(frame: DataFrame, per_task: int = MESSAGES_PER_TASK) -> DataFrame:
    """Spread rows that few tasks would read, or of which one task would get too many.

    Parsing is the costliest step per message.  A log held in a few large
    unsplittable files would otherwise be parsed by a few tasks, and large
    files would give a task more rows than it can sort in memory.  Such rows
    are hash-partitioned by seq (unique per message, so no partition is hot),
    about ``per_task`` to each.  The rows of each partition decide, not the
    number of partitions: a file that can't be split is read in one of them,
    and the others stay empty.  If none holds over twice its even share, all
    are left as they are, with no shuffle.  ``frame`` is counted, so it should
    be stored or read from files.
    """
    sizes = frame.groupBy(F.spark_partition_id().alias("part")).count()
    total, largest = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    wanted = max(frame.sparkSession.sparkContext.defaultParallelism, -(-total // per_task))
    if largest <= 2 * -(-total // wanted):
        return frame
    return frame.repartition(wanted, "seq")


def with_parsed(decoded: DataFrame) -> DataFrame:
    """Add the parsed message fields (see ``MESSAGE_TYPE``) to decoded rows."""
    return parse_messages(spread(decoded))


def parsed_fields(parsed: DataFrame) -> DataFrame:
    """Envelope columns of well-formed messages."""
    return parsed.where(F.col("ok")).select("seq", "database", "table", "type", "data")


def parse_changes(changes: DataFrame) -> DataFrame:
    """Well-formed messages as ``(seq, database, table, type, data)``."""
    return parsed_fields(with_parsed(decode_values(changes)))


def is_valid_change(database: str = DEFAULT_DATABASE) -> Column:
    """Predicate over parsed columns: a row change of ``database`` with a payload."""
    has_value = F.exists(F.map_values(F.col("data")), lambda v: v.isNotNull())
    valid = (F.col("database") == F.lit(database)) & F.col("type").isin(ROW_CHANGE_TYPES) & has_value
    # A message without a database, type or payload is no valid change, rather than unknown.
    return F.coalesce(valid, F.lit(False))


def filter_changes(parsed: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Valid row changes of one database: markers, DDL and empty payloads drop."""
    return parsed.where(is_valid_change(database))


def dedupe_messages(changes: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies of a message collapse to one.

    The shuffle is on ``seq``, which is unique per message, so no key is hot.
    """
    return changes.dropDuplicates(["seq"])


def change_volume_by_table(parsed: DataFrame) -> DataFrame:
    """Messages per (database, table, type) with their seq range."""
    return parsed.groupBy("database", "table", "type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
    )
