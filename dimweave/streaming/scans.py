"""Stream scans of the change-log topic and a running grouped count.

Both scans write to a Parquet file sink whose commit log makes each
micro-batch appear exactly once, also after a restart from the checkpoint.
No watermark is set: a message is never dropped for arriving late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimweave.streaming import store as st


def sink_to_files(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append every message of ``stream`` to Parquet files, unchanged."""
    return (
        stream.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def read_sunk(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Rows of a file sink; only files of committed batches are listed."""
    if not st.path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir)


class RunningCount:
    """Running row count per key of a stream, kept in the checkpointed state.

    Each micro-batch's complete result replaces the stored table through a
    ``batch_id`` partition; readers take the last committed one.
    """

    def __init__(self, keys: list[str], store_root: str, name: str = "cnt"):
        self.keys = keys
        self.name = name
        self.root = os.path.join(store_root, "counts")
        self.commits = st.BatchCommits(store_root)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        st.write_partition(batch, self.root, batch_id)
        self.commits.commit(batch.sparkSession, batch_id)

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        counts = stream.groupBy(*self.keys).agg(F.count(F.lit(1)).alias(self.name))
        return (
            counts.writeStream.outputMode("complete")
            .foreachBatch(self._write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def result(self, spark: SparkSession, schema: str) -> DataFrame:
        last = self.commits.last(spark)
        rows = st.read_table(spark, self.root, schema)
        if last is None:
            return rows.where(F.lit(False)).drop("batch_id")
        return rows.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def print_stream(
    stream: DataFrame, checkpoint: str, rows: int = 20, available_now: bool = False
) -> StreamingQuery:
    """Print each micro-batch of ``stream`` to the console, for inspection."""
    writer = (
        stream.writeStream.format("console")
        .option("truncate", "false")
        .option("numRows", str(rows))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
