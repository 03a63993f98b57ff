"""Small helpers that the operators share: adding computed columns, bounded labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def add_columns(
    rows: DataFrame, column: str, schema: str, compute: Callable[[pa.Array], dict[str, pa.Array]]
) -> DataFrame:
    """``rows`` with ``column`` replaced by the columns of ``schema`` computed from it.

    ``compute`` gets the column one Arrow batch at a time.  Columns of
    ``rows`` whose names are in ``schema`` are dropped first.
    """
    added = StructType.fromDDL(schema)
    taken = {name.lower() for name in added.fieldNames()} | {column.lower()}
    kept = [name for name in rows.columns if name.lower() not in taken]
    source = rows.select(*(F.col(f"`{name}`") for name in kept), F.col(f"`{column}`"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column(len(kept)))
            columns = [*batch.columns[: len(kept)], *(made[name] for name in added.fieldNames())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added.fieldNames()])

    return source.mapInArrow(run, StructType([*source.schema.fields[: len(kept)], *added.fields]))


def batch_of(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one Arrow batch; ``found`` may be empty."""
    columns = zip(*found) if found else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def join_null_safe(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of both with equal ``keys``, where null equals null; the keys stand there once."""
    renamed = others.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return rows.join(renamed, same).drop(*(f"_other_{key}" for key in keys))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, label)`` of each labelled document; one with both labels counts in class 1."""
    return (
        labels.where(F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int
) -> list[tuple[str, int]]:
    """At most ``per_class`` labelled texts of each class, chosen by a hash of their id.

    Texts over ``max_chars`` are not used for fitting.  Rows with a null
    label are left out; a document with both labels counts in class 1.
    """
    known = known_labels(labels, label)
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    rows = []
    for value in (0, 1):
        chosen = (
            known.where(F.col("label") == value)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(per_class)
        )
        # Ids may repeat in both tables' rows, so the texts are limited as well.
        rows += texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(per_class).collect()
    return [(row.text, row.label) for row in rows]


def class_shares(labels: DataFrame, label: str) -> float:
    """The share of class 1 among all labelled rows; one half if there are none."""
    share = labels.where(F.col(label).isin(0, 1)).agg(F.avg(label)).first()[0]
    return 0.5 if share is None else float(share)
