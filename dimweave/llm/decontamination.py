"""Benchmark items that documents contain, found by fingerprints of item-sized windows.

Wherever a document shares a word shingle with an item, the window of as many
words as the item has, laid so that the shingles coincide, is looked at; a
passage that is similar to an item always has such a window.  Equal windows
are taken once.  Each window and item gets a 128-bit SimHash of its shingles.
The 32 digits of the fingerprints are joined one by one: two fingerprints that
differ in at most 31 bits have a digit in common, so none within the radius is
missed.  The fingerprints of short items vary more, so they are joined by 64
digits, which covers 63 bits.  The weighted Jaccard similarity of the shingles,
with their number of occurrences as weights, then decides.

Words are runs without white space, in lower case.  A null or empty text has
no windows.  An item of fewer words than a shingle is found where its words
stand in a row; one without words is found nowhere.  Rows that repeat a doc_id
count as one document, as do those without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimweave.llm.tables import join_null_safe
from dimweave.session import cut

# Items of up to so many words are compared within the wider radius.
SHORT_ITEM = 14
# Largest table, in rows, that is sent to every task; beyond it both sides are shuffled.
BROADCAST_ROWS = 500_000


def _bounded(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    space = "[\\x20\\x09-\\x0D]+"
    cut_text = F.split(F.lower(F.coalesce(text, F.lit(""))), space)
    return F.filter(cut_text, lambda word: word != "")


def shingles(listed: Column, size: int) -> Column:
    """A hash of every run of ``size`` words."""
    last = F.size(listed) - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0))))
    return F.coalesce(
        F.transform(starts, lambda k: F.xxhash64(F.slice(listed, k + 1, size))),
        F.array().cast("array<bigint>"),
    )


def fingerprint(hashes: Column) -> Column:
    """The SimHash of these shingles as 32 numbers of four bits."""

    def bit(salt: int, place: Column) -> Column:
        votes = F.aggregate(
            hashes,
            F.lit(0),
            lambda total, h: total
            + F.when(F.getbit(F.xxhash64(h, F.lit(salt)), place) == 1, 1).otherwise(-1),
        )
        return F.when(votes > 0, 1).otherwise(0)

    def digit(salt: int, place: Column) -> Column:
        return sum((bit(salt, place * 4 + k) * (1 << k) for k in range(1, 4)), bit(salt, place * 4))

    def half(salt: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(15)), lambda place: digit(salt, place))

    return F.concat(half(1), half(2))


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists; an element weighs as often as it occurs."""

    def times(listed: Column, x: Column) -> Column:
        return F.size(F.filter(listed, lambda y: y == x))

    common = F.aggregate(
        F.array_distinct(a), F.lit(0), lambda total, x: total + F.least(times(a, x), times(b, x))
    )
    return common / (F.size(a) + F.size(b) - common)


def _half_digits(rows: DataFrame) -> DataFrame:
    """The same fingerprints as 64 numbers of two bits."""
    halves = F.transform("print", lambda digit: F.array(digit % 4, F.shiftright(digit, 2)))
    return rows.withColumn("print", F.flatten(halves))


def _near(windows: DataFrame, known: DataFrame) -> DataFrame:
    """``(span, item_id)`` of fingerprints that differ in fewer bits than they have digits."""
    by_digit = [rows.select("*", F.posexplode("print").alias("place", "digit")) for rows in (windows, known)]
    return (
        by_digit[0]
        .select("span", "place", "digit", F.col("print").alias("own"))
        .join(_bounded(by_digit[1].select("item_id", "place", "digit", "print")), ["place", "digit"])
        .where(distance(F.col("own"), F.col("print")) < F.size("own"))
        .select("span", "item_id")
        .distinct()
    )


def _runs(texts: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """``(doc_id, item_id, similarity)`` where all words of an item of fewer than ``size`` stand in a row.

    The words of both are compared by a hash of the run.
    """
    found = None
    for n in range(1, size):
        wanted = items.where(F.size("words") == n).select("item_id", F.xxhash64("words").alias("run"))
        runs = texts.select("doc_id", F.explode(F.array_distinct(shingles(F.col("words"), n))).alias("run"))
        own = runs.join(_bounded(wanted), "run").select("doc_id", "item_id").distinct()
        found = own if found is None else found.unionByName(own)
    return found.withColumn("similarity", F.lit(1.0))


def find_leaks(
    documents: DataFrame, items: DataFrame, size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """``(doc_id, item_id, similarity)`` for every item that a document contains.

    ``similarity`` is that of the most similar window, ``threshold`` or more.
    """
    listed = cut(items.select("item_id", words(F.col("text")).alias("words")))
    known = cut(
        listed.select("item_id", F.size("words").alias("n"), shingles(F.col("words"), size).alias("item"))
        .where(F.size("item") > 0)
        .withColumn("print", fingerprint(F.col("item")))
    )
    places = known.select("n", F.posexplode("item").alias("offset", "shingle")).distinct()
    texts = documents.select("doc_id", words(F.col("text")).alias("words"))
    at = texts.select("doc_id", F.posexplode(shingles(F.col("words"), size)).alias("at", "shingle"))
    starts = cut(
        at.join(_bounded(places), "shingle")
        .select("doc_id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "n")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "n")).alias("starts"))
    )
    spans = (
        join_null_safe(documents.select("doc_id", "text"), _bounded(starts), ["doc_id"])
        .select("doc_id", "starts", words(F.col("text")).alias("words"))
        .select(
            "doc_id",
            F.explode(
                F.transform("starts", lambda s: F.array_join(F.slice("words", s.start + 1, s.n), " "))
            ).alias("span"),
        )
    )
    spans = cut(spans.distinct())
    windows = cut(
        spans.select("span")
        .distinct()
        .select("span", shingles(F.split("span", " "), size).alias("window"))
        .where(F.size("window") > 0)
        .withColumn("print", fingerprint(F.col("window")))
    )
    short = F.col("n") <= SHORT_ITEM, F.size("window") <= SHORT_ITEM - size + 1
    near = _near(windows, known.where(~short[0])).unionByName(
        _near(_half_digits(windows.where(short[1])), _half_digits(known.where(short[0])))
    )
    found = (
        near.join(windows.select("span", "window"), "span")
        .join(_bounded(known.select("item_id", "item")), "item_id")
        .select("span", "item_id", similarity(F.col("window"), F.col("item")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    leaks = spans.join(found, "span").groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity")
    )
    tiny = listed.where(F.size("words").between(1, size - 1))
    return leaks.unionByName(_runs(texts, tiny, size)) if tiny.limit(1).count() else leaks
