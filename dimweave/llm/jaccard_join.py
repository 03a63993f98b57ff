"""Texts that share most of their word shingles, found with a forest of MinHash prefix trees.

Texts with the same set of shingles form a class, and only classes are
compared.  Each class has a label of MinHash values in each tree of the forest,
and classes below one node of a tree, which have a prefix of their labels in
common, are candidates.  Prefixes are whole labels at first.  Those of classes
that have met no other are shortened, value by value, until a partner at the
threshold would have been met with the target recall.  Candidates that hang
together form a cluster.

All pairs of a cluster are then compared exactly, in blocks of bounded size
that are spread over tasks; each block gives only the number of links of a
class and one link for each class that holds its group together.

The shingle sets of a large cluster are sent once for each of its blocks, and
no pair is written.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.llm.components import components
from dimweave.llm.shingles import digests, overlaps, shingle_sets, signatures
from dimweave.llm.tables import add_columns, join_null_safe
from dimweave.llm.text_arrays import mix, slices
from dimweave.session import cut

# By whole labels, two sets at a similarity of 0.8 meet in 99.93 % of cases; by one value less, in 99.99 %.
TREES, LABEL = 40, 8
# A block holds about so many texts, and so many shingles, at most.
BLOCK, BLOCK_SHINGLES = 256, 1_000_000


def prefix_length(threshold: float, trees: int, label: int, recall: float) -> int:
    """The greatest length of a prefix, up to ``label``, by which sets at ``threshold`` meet with this ``recall``."""
    length = label
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def sign(documents: DataFrame, size: int, trees: int, lengths: Sequence[int]) -> DataFrame:
    """``documents`` with the ``class`` and ``size`` of their shingle set and their nodes in all trees.

    The column ``nodes_<n>`` names the node of each tree that the first n values of the label lead to.
    """

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        classes, sizes = [], []
        nodes: dict[int, list] = {n: [] for n in lengths}
        for texts in slices(column):
            shingles, ends = shingle_sets(texts, size)
            values = signatures(shingles, ends, trees * max(lengths)).astype(np.uint64)
            names = digests(shingles, ends)
            classes += names
            sizes += np.diff(ends, prepend=0).tolist()
            keys = np.tile(np.arange(1, trees + 1, dtype=np.uint64), (len(values), 1))
            for n in range(1, max(lengths) + 1):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, (n - 1) * trees : n * trees])
                if n in nodes:
                    own = iter(keys.view(np.int64).tolist())
                    nodes[n] += [next(own) if name else None for name in names]
        return {
            "class": pa.array(classes, pa.binary()),
            "size": pa.array(sizes, pa.int64()),
            **{f"nodes_{n}": pa.array(nodes[n], pa.list_(pa.int64())) for n in lengths},
        }

    added = ["class binary", "size long", *(f"nodes_{n} array<long>" for n in lengths)]
    return add_columns(documents, "text", ", ".join(added), compute)


def meet(classes: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """``(node, root)``: each class that met others, and the least class below the same node of a tree.

    ``lengths`` are those of the prefixes, the greatest first.  At each, only
    nodes above a class that has met no other yet count, with all classes below them.
    """
    met = None
    for n in lengths:
        own = classes.select(F.col("class").alias("node"), f"nodes_{n}")
        if met is None:
            own = own.withColumn("alone", F.lit(True))
        else:
            others = met.select("node").distinct().withColumn("found", F.lit(True))
            own = own.join(others, "node", "left").withColumn("alone", F.col("found").isNull())
        placed = own.select("node", "alone", F.explode(f"nodes_{n}").alias("prefix"))
        shared = (
            placed.groupBy("prefix")
            .agg(F.min("node").alias("root"), F.count("*").alias("n"), F.max("alone").alias("wanted"))
            .where("n > 1 AND wanted")
        )
        new = cut(placed.join(shared, "prefix").select("node", "root").distinct())
        met = new if met is None else met.unionByName(new)
    return met


def _compare(names: list[bytes], sets: list[np.ndarray], parts: np.ndarray | None, copies: np.ndarray, threshold: float):
    """For each class of a block pair, the texts it is linked to and the least class of its group.

    With ``parts`` only classes of different parts are compared.
    """
    common = overlaps(sets)
    sizes = np.diag(common)
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, False)
    if parts is not None:
        linked &= parts[:, None] != parts
    order = np.argsort(np.array(names, object))
    root = np.empty(len(names), int)
    root[order] = np.arange(len(names))
    while True:
        near = np.minimum(root, np.where(linked, root, len(names)).min(1))
        near = np.minimum(near, near[order[near]])
        if (near == root).all():
            return (linked @ copies).tolist(), [names[k] for k in order[root]]
        root = near


def _compare_blocks(blocks: DataFrame, threshold: float) -> DataFrame:
    """Links within each block pair; rows of a pair lie together in one partition."""

    def finish(rows: list[dict]) -> tuple[list, list, list]:
        once = list({(row["class"], row["part"]): row for row in rows}.values())
        names = [row["class"] for row in once]
        sets = [np.frombuffer(row["shingles"], np.uint64) for row in once]
        parts, copies = (np.array([row[name] for row in once]) for name in ("part", "copies"))
        # One of two parts may hold no class, so the rows alone don't tell a pair of parts from a single one.
        two = rows[0]["low"] != rows[0]["high"]
        return names, *_compare(names, sets, parts if two else None, copies, threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, pair, done = [], None, ([], [], [])

        def batch() -> pa.RecordBatch:
            made = [pa.array(x, t) for x, t in zip(done, (pa.binary(), pa.int64(), pa.binary()))]
            return pa.RecordBatch.from_arrays(made, names=["node", "links", "root"])

        for table in batches:
            for row in table.to_pylist():
                own = (row["cluster"], row["low"], row["high"])
                if own != pair and rows:
                    for into, new in zip(done, finish(rows)):
                        into.extend(new)
                    rows = []
                    if len(done[0]) > 10_000:
                        yield batch()
                        done = ([], [], [])
                pair = own
                rows.append(row)
        if rows:
            for into, new in zip(done, finish(rows)):
                into.extend(new)
        yield batch()

    key = ["cluster", "low", "high"]
    dealt = blocks.repartition(*key).sortWithinPartitions(*key)
    return dealt.mapInArrow(run, "node binary, links long, root binary")


def join_similar(
    documents: DataFrame,
    size: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    trees: int = TREES,
    label: int = LABEL,
) -> DataFrame:
    """``(doc_id, text_hash, class_id, n_links, first)`` for every row of ``documents``.

    Two texts are linked if the Jaccard similarity of their sets of ``size``
    word shingles is ``threshold`` or more.  ``class_id`` is the least doc_id
    of all texts that are linked directly or through others; ``n_links``
    counts the other rows that a row is linked to directly, copies included;
    ``first`` marks one row of each class.

    A null or empty text, or one of white space, has no shingles: it is a
    class of its own without links.  A text of fewer than ``size`` words is
    linked only to texts of the same words.

    Rows with a null doc_id are compared like all others.  They stand for
    their class, with a null ``class_id``, only if no row of it has an id.

    ``recall`` holds for the partners of a text that has met none by its whole
    labels.  Its further partners are met with the recall of whole labels, so
    ``label`` must not be longer than that allows.
    """
    hashed = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    # Ids come before nulls.
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    lengths = range(label, prefix_length(threshold, trees, label, recall) - 1, -1)
    signed = cut(sign(hashed, size, trees, lengths))
    classes = signed.where("class IS NOT NULL").groupBy("class").agg(
        F.count("*").alias("copies"),
        F.first("size").alias("size"),
        F.min(own).alias("sample"),
        *(F.first(f"nodes_{n}").alias(f"nodes_{n}") for n in lengths),
    )
    clusters = components(meet(classes, lengths))
    roots = clusters.select(F.col("root").alias("node"), "root").distinct()
    members = (
        clusters.unionByName(roots)
        .select(F.col("node").alias("class"), F.col("root").alias("cluster"))
        .join(classes.select("class", "copies", "size", "sample.doc_id", "sample.text_hash"), "class")
    )
    blocks_needed = F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)
    parts = members.groupBy("cluster").agg(F.ceil(blocks_needed).cast("int").alias("parts"))
    wanted = members.drop("size").join(parts, "cluster")

    def shingle_column(column: pa.Array) -> dict[str, pa.Array]:
        made = []
        for texts in slices(column):
            shingles, ends = shingle_sets(texts, size)
            data = shingles.tobytes()
            made += [data[8 * a : 8 * b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        return {"shingles": pa.array(made, pa.binary())}

    sampled = join_null_safe(hashed, wanted, ["doc_id", "text_hash"])
    sets = add_columns(sampled, "text", "shingles binary", shingle_column)
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    blocks = sets.withColumn("part", part).select(
        "cluster",
        "class",
        "copies",
        "shingles",
        "part",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"),
    )
    compared = cut(
        _compare_blocks(
            blocks.select(
                "cluster",
                F.least("part", "other").alias("low"),
                F.greatest("part", "other").alias("high"),
                "class",
                "copies",
                "shingles",
                "part",
            ),
            threshold,
        )
    )
    links = compared.groupBy(F.col("node").alias("class")).agg(F.sum("links").alias("links"))
    groups = components(compared.select("node", "root")).withColumnRenamed("node", "class")
    known = (
        classes.select("class", "copies", "sample")
        .join(groups, "class", "left")
        .join(links, "class", "left")
        .select("class", F.coalesce("root", "class").alias("root"), "sample", "copies", "links")
    )
    firsts = known.groupBy("root").agg(F.min("sample").alias("first"))
    known = known.join(firsts, "root").select("class", "copies", "links", "first")
    rows = signed.select("doc_id", "text_hash", "class").join(known, "class", "left")
    return rows.select(
        "doc_id",
        "text_hash",
        F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce(own == F.col("first"), F.lit(True)).alias("first"),
    )
