"""A reproducible shuffle of rows into shards of equal row counts.

Rows get gapless numbers in an order that their content alone decides.  A
Feistel network permutes the numbers below the next power of four, and walking
the cycle until the result is a row number again makes it a permutation of the
rows themselves.  The place ``p`` that a row gets lies in shard ``p mod n`` at
slot ``p div n``, so shard and slot can be computed for any row, and the row
for any slot, without a lookup.

Rows that are equal in every given column are interchangeable: they share
their set of places.  No rows give no places.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimweave.llm.text_arrays import mix

ROUNDS = 6


def _network(places: np.ndarray, n: int, seed: int, back: bool) -> np.ndarray:
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    left, right = places >> half, places & low
    for k in reversed(range(ROUNDS)) if back else range(ROUNDS):
        key = np.uint64((seed * ROUNDS + k) % (1 << 31) << 32)
        if back:
            left, right = right ^ (mix(left ^ key) & low), left
        else:
            left, right = right, left ^ (mix(right ^ key) & low)
    return (left << half) | right


def permute(places: np.ndarray, n: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """Where each of ``places`` goes in a permutation of 0 to n - 1; ``back`` inverts it."""
    out = _network(places.astype(np.uint64), n, seed, back)
    while (beyond := out >= n).any():
        out[beyond] = _network(out[beyond], n, seed, back)
    return out.astype(np.int64)


def row_at(shard: int, slot: int, n: int, shards: int, seed: int = 0) -> int:
    """The number of the row that lies in this slot of this shard."""
    return int(permute(np.array([slot * shards + shard]), n, seed, back=True)[0])


def number_rows(rows: DataFrame, columns: list[str], per_group: int = 20_000) -> DataFrame:
    """``rows`` with ``row_number`` from 0, gapless, in an order decided by ``columns``.

    Rows are numbered within hash groups of about ``per_group`` rows, and each
    group starts where the one before it ends.
    """
    groups = min(max(1, rows.count() // per_group), 1 << 16)
    keyed = rows.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(groups)))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("_group")
        .count()
        .select("_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    rank = F.row_number().over(Window.partitionBy("_group").orderBy(*columns))
    # At most 65,536 groups, so the starts always fit in a broadcast.
    return (
        keyed.withColumn("_rank", rank)
        .join(F.broadcast(starts), "_group")
        .withColumn("row_number", F.col("_start") + F.col("_rank") - 1)
        .drop("_group", "_start", "_rank")
    )


def assign_shards(rows: DataFrame, columns: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with their ``row_number``, ``shard`` and ``slot``; shard sizes differ by one at most."""
    n = rows.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), n, seed))

    placed = number_rows(rows, columns).withColumn("_place", place("row_number"))
    return placed.select(
        *(f"`{c}`" for c in placed.columns if c not in ("_place", "shard", "slot")),
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).alias("slot"),
    )
