"""Sink tables that are created, emptied and dropped one by one.

Every table has a folder of its own, and a small manifest says which folder
holds it and after which position its cells count.  An action on a table
changes its line of the manifest and nothing else: no cell of any table is
read or written, and values that a fold would skip stay as they are.  Each
change writes a new manifest and marks it complete last, so readers see all of
an action or nothing.  Folders that no manifest names any more are left for
their owner to delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.operators import sinks
from dimweave.operators.cells import CELL_COLUMNS
from dimweave.operators.rules import SINK_NAME_PATTERN

MANIFEST_SCHEMA = "sink_table string, folder string, after_seq bigint"


class TableStore:
    """The sink tables below ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def tables(self) -> dict[str, tuple[str | None, int | None]]:
        """The folder of each table (None if it is empty) and the position after which its cells count."""
        current = sinks.latest_complete(self.spark, f"{self.root}/manifests")
        if current is None:
            return {}
        # One row for each sink table.
        rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(current).collect()
        return {row.sink_table: (row.folder, row.after_seq) for row in rows}

    def _publish(self, tables: dict[str, tuple[str | None, int | None]]) -> None:
        rows = self.spark.createDataFrame([(name, *entry) for name, entry in tables.items()], MANIFEST_SCHEMA)
        sinks.write_version(self.spark, rows.coalesce(1), f"{self.root}/manifests")

    def write(self, cells: DataFrame) -> None:
        """Replace the tables that ``cells`` names, all in one pass; other tables stay as they are.

        Cells of tables whose names are not plain identifiers are refused.
        """
        folder = sinks.new_folder(f"{self.root}/cells")
        named = cells.where(F.col("sink_table").rlike(SINK_NAME_PATTERN)).select(*CELL_COLUMNS)
        (
            named.withColumn("_table", F.col("sink_table"))
            .hint("rebalance", "_table")
            .sortWithinPartitions("_table", "row_key", "column")
            .write.partitionBy("_table")
            .parquet(folder)
        )
        written = self.spark.read.schema("_table string").parquet(folder).distinct().collect()
        self._publish(self.tables() | {row[0]: (f"{folder}/_table={row[0]}", None) for row in written})

    def apply(self, actions: DataFrame) -> None:
        """Create, empty and drop tables as all ``actions`` so far demand (``operators.rules.table_lifecycle``).

        A dropped table that was written again at a later position stays, with
        its later cells.
        """
        tables = self.tables()
        for row in sinks.table_catalog(actions, SINK_NAME_PATTERN).collect():
            folder, after = tables.pop(row.sink_table, (None, None))
            resets = [seq for seq in (after, row.reset_seq) if seq is not None]
            entry = (folder, max(resets, default=None))
            if row.live or self._cells({row.sink_table: entry}).limit(1).count():
                tables[row.sink_table] = entry
        self._publish(tables)

    def _cells(self, tables: dict[str, tuple[str | None, int | None]]) -> DataFrame:
        folders = [folder for folder, _ in tables.values() if folder is not None]
        if not folders:
            return self.spark.createDataFrame([], sinks.CELL_SCHEMA)
        cells = self.spark.read.schema(sinks.CELL_SCHEMA).parquet(*folders)
        for name, (_, after) in tables.items():
            if after is not None:
                cells = cells.where((F.col("sink_table") != name) | (F.col("seq") > after))
        return cells.select(*CELL_COLUMNS)

    def read(self, *names: str) -> DataFrame:
        """The cells of the named tables, or of all; no other table's folder is opened."""
        tables = self.tables()
        return self._cells({name: tables[name] for name in names} if names else tables)
