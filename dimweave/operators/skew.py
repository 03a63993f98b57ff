"""Grouped counts and sums that stay balanced when one key holds most rows.

Salting: each row gets a sub-group number derived from a hash of its own
columns, so the value is the same when a task is retried.  The first
aggregation runs per (key, sub-group), spreading a hot key over up to
``buckets`` reduce tasks; the second combines at most ``buckets`` partial
rows per key.  Both stages use partial (map-side) aggregation.  Counts are
summed in stage two, never recounted, so any number of sub-groups gives the
plain grouped result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 32


def salt(columns: list[str], buckets: int) -> Column:
    """Stable sub-group number in ``[0, buckets)`` from a hash of ``columns``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets))


def count_by_key(frame: DataFrame, keys: list[str]) -> DataFrame:
    """Plain grouped row count, nulls forming their own group."""
    return frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def salted_count(
    frame: DataFrame,
    keys: list[str],
    salt_columns: list[str],
    buckets: int = DEFAULT_BUCKETS,
    name: str = "cnt",
) -> DataFrame:
    """Row count per key, computed over ``buckets`` sub-groups per key."""
    staged = frame.select(*keys, salt(salt_columns, buckets).alias("_salt"))
    partial = staged.groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias(name))


def salted_sum_and_count(
    frame: DataFrame,
    keys: list[str],
    amount: str,
    salt_columns: list[str],
    buckets: int = DEFAULT_BUCKETS,
    total_type: str = "decimal(26,2)",
) -> DataFrame:
    """Exact sum of non-null ``amount`` and row count per key, salted.

    The sum is null when every amount of the key is null.
    """
    staged = frame.select(*keys, amount, salt(salt_columns, buckets).alias("_salt"))
    partial = staged.groupBy(*keys, "_salt").agg(
        F.sum(amount).alias("_t"), F.count(F.lit(1)).alias("_n")
    )
    return partial.groupBy(*keys).agg(
        F.sum("_t").cast(total_type).alias("total"), F.sum("_n").cast("bigint").alias("cnt")
    )


# A key with more rows than this is spread over sub-groups in a join.
HOT_ROWS = 1_000_000


def join_spread(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    hot_rows: int = HOT_ROWS,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """``large`` joined to ``small`` on ``key``, with the rows of hot keys spread over ``buckets`` tasks.

    A count finds the keys with over ``hot_rows`` rows in ``large``; their
    rows get a sub-group each, and their rows in ``small`` are copied to every
    sub-group.  Rows without a key are spread too, as they match nothing.
    ``large`` is read twice, so write it first if it is costly to compute.
    """
    counted = large.where(F.col(key).isNotNull()).groupBy(key).count()
    # One hot_rows-th of the number of rows at most.
    hot = F.broadcast(counted.where(F.col("count") > hot_rows).select(key, F.lit(True).alias("_hot")))
    sub_group = F.when(F.col(key).isNull() | F.col("_hot"), salt(large.columns, buckets)).otherwise(0)
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    spread = large.join(hot, key, "left").withColumn("_salt", sub_group.cast("int")).drop("_hot")
    copied = small.join(hot, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return spread.join(copied, [key, "_salt"], how).drop("_salt")


def distinct_messages(keyed: DataFrame) -> DataFrame:
    """One row per message; copies of a message are equal in these columns."""
    return keyed.select("sink_table", "row_key", "seq").distinct()


def salted_change_count(keyed: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct messages per (sink_table, row_key), salted by seq."""
    return salted_count(
        distinct_messages(keyed), ["sink_table", "row_key"], ["seq"], buckets, name="changes"
    )


def hot_row_keys(keyed: DataFrame, top: int = 20, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The ``top`` keys with the most distinct messages, ranked from 1.

    Each partition keeps its own top rows before the final merge, so no task
    sorts every key.
    """
    counts = salted_change_count(keyed, buckets)
    order = [F.col("changes").desc(), F.col("sink_table").asc(), F.col("row_key").asc()]
    best = counts.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "sink_table", "row_key", "changes")


def approx_hot_keys(
    keyed: DataFrame, share: float = 0.0075, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Keys whose share of distinct messages is at least ``share``.

    Counts come from the salted aggregation, so ``est_changes`` is exact.
    The reduced counts (one row per key) are checkpointed to the shared
    checkpoint folder, and the total is their sum, so the log is read once.
    """
    counts = salted_change_count(keyed, buckets).checkpoint(eager=True)
    total = counts.agg(F.sum("changes").alias("n")).first()["n"] or 0
    return counts.where(F.col("changes") >= F.lit(share * total)).select(
        "sink_table", "row_key", F.col("changes").alias("est_changes")
    )
