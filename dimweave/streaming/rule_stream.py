"""Rule state kept from the rule change log read as a stream.

The state is the latest message per source table, deletes included, so it
stays one row per table however long the log grows.  Each micro-batch merges
its messages into the previous state and writes the new state and the
current rule table to its own ``batch_id`` partition; a replayed batch
rewrites the same partition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimweave.operators import rules as rule_ops
from dimweave.operators.rules import RULE_FIELDS
from dimweave.streaming import store as st

STATE_SCHEMA = (
    "source_table string, op string, sink_table string, sink_family string, "
    "sink_columns string, sink_row_key string, seq bigint"
)
RULES_SCHEMA = (
    "source_table string, sink_table string, sink_family string, sink_columns string, "
    "sink_row_key string, seq bigint"
)


class RuleStateStream:
    """Micro-batch function and readers of the streamed rule state.

    With ``dim_rules`` the current table falls back to the start-up snapshot
    for tables no message has named (a delete hides the snapshot row too).
    """

    def __init__(self, store_root: str, dim_rules: DataFrame | None = None):
        self.state_root = os.path.join(store_root, "state")
        self.rules_root = os.path.join(store_root, "rules")
        self.commits = st.BatchCommits(store_root)
        self.dim_rules = dim_rules

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = self.commits.last(spark, before=batch_id)
        previous = st.read_table(spark, self.state_root, STATE_SCHEMA)
        previous = previous.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
        incoming = rule_ops.rule_messages(batch.select("seq", "value")).select(
            "source_table", "op", *RULE_FIELDS[1:], "seq"
        )
        merged = previous.unionByName(incoming)
        latest = merged.groupBy("source_table").agg(
            F.max_by(F.struct("op", *RULE_FIELDS[1:], "seq"), F.col("seq")).alias("m")
        ).select("source_table", "m.*")
        latest = latest.cache()
        st.write_partition(latest, self.state_root, batch_id)
        st.write_partition(self._current(latest), self.rules_root, batch_id)
        self.commits.commit(spark, batch_id)
        latest.unpersist()

    def _current(self, latest: DataFrame) -> DataFrame:
        from_log = latest.where(F.col("op") != "d").select(*RULE_FIELDS, "seq")
        if self.dim_rules is None:
            return from_log
        snap = rule_ops.rule_snapshot(self.dim_rules).join(
            latest.select("source_table"), "source_table", "left_anti"
        )
        return from_log.unionByName(snap.select(*RULE_FIELDS, F.lit(None).cast("bigint").alias("seq")))

    def start(self, rule_stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = (
            rule_stream.writeStream.foreachBatch(lambda f, i: self.process_batch(f, i))
            .option("checkpointLocation", checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def current(self, spark: SparkSession) -> DataFrame:
        """The current rule table written by the last committed batch."""
        last = self.commits.last(spark)
        if last is None:
            if self.dim_rules is None:
                return spark.createDataFrame([], RULES_SCHEMA)
            return rule_ops.rule_snapshot(self.dim_rules).select(
                *RULE_FIELDS, F.lit(None).cast("bigint").alias("seq")
            )
        rules = st.read_table(spark, self.rules_root, RULES_SCHEMA)
        return rules.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
