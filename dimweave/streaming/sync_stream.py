"""Continuous dimension sync over the change-log and rule-log streams.

Both logs are read in one streaming query (a union tagged by ``kind``), so
one checkpoint pins the offsets of both.  Each micro-batch:

1. appends its rule messages to the stored rule log and rebuilds the rule
   versions (rule data is small: one row per rule edit);
2. parses its change messages once and stores the text of the valid ones, so
   that they can be routed again if an earlier rule arrives later;
3. finds the seq spans whose governing rule changed because of rule
   messages new in this batch, records them as voids, and routes the stored
   changes in those spans again, reading only batches whose stored seq
   range reaches the span (each commit row records its batch's highest seq);
4. writes per-message cells, delete markers and rejects as one table
   partitioned by kind, then a commit row holding the batch's highest
   stored seq.

Routing depends only on seq, so the result does not depend on how the two
logs are split into batches or ordered within them.  Work per batch follows
the batch (plus the stored changes of a span voided by a late rule), not the
size of the stored tables.  Readers drop rows of voided spans written before
the void, keep committed batches only and fold the cells, on top of the
latest compacted base when one exists.  A base keeps the last delete of each
row beside its cells, so an older change that arrives later stays deleted.

With table management on, rule messages also create, drop and recreate sink
tables: cells older than their table's last drop are gone, whenever they
arrive.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimweave.operators import rules as rule_ops
from dimweave.operators import sinks
from dimweave.operators.cells import CELL_COLUMNS
from dimweave.operators.changes import DEFAULT_DATABASE, tasks_for
from dimweave.operators.routing import ROUTED_COLUMNS, rule_side
from dimweave.plans import sync
from dimweave.streaming import store as st

CHANGE_SCHEMA = "seq bigint, table string, value string"
ROUTED_SCHEMA = (
    "seq bigint, op string, data map<string,string>, source_table string, sink_table string, "
    "sink_family string, sink_columns string, sink_row_key string"
)
RULE_LOG_SCHEMA = "seq bigint, value string"
LOG_SCHEMA = (
    "source_table string, seq bigint, sink_table string, row_key string, family string, "
    "is_delete boolean, column string, value string, reason string, kind string"
)
RETIRED_SCHEMA = "seq bigint"
VOID_SCHEMA = "source_table string, lo bigint, hi bigint"
BASE_SCHEMA = "path string, max_seq bigint"
BASE_ROWS_SCHEMA = (
    "row_key string, family string, seq bigint, column string, value string, "
    "is_delete boolean, sink_table string"
)


def tagged_union(change_stream: DataFrame, rule_stream: DataFrame) -> DataFrame:
    """Both logs as one stream of ``(kind, seq, value, rule_value)``."""
    changes = change_stream.select(
        F.lit("change").alias("kind"),
        "seq",
        F.col("value").cast("binary").alias("value"),
        F.lit(None).cast("string").alias("rule_value"),
    )
    rules = rule_stream.select(
        F.lit("rule").alias("kind"),
        "seq",
        F.lit(None).cast("binary").alias("value"),
        F.col("value").cast("string").alias("rule_value"),
    )
    return changes.unionByName(rules)


class StreamStore:
    """Locations of a streaming sync's stored tables."""

    def __init__(self, root: str):
        self.root = root
        self.rule_log = os.path.join(root, "rule_log")
        self.changes = os.path.join(root, "changes")
        self.log = os.path.join(root, "log")
        self.routed = os.path.join(root, "routed")
        self.voids = os.path.join(root, "voids")
        self.bases = os.path.join(root, "bases")
        self.retired = os.path.join(root, "retired")
        self.commits = st.BatchCommits(root)


class StreamingSync:
    """The micro-batch function of the continuous sync and its readers."""

    def __init__(
        self,
        dim_rules: DataFrame,
        store_root: str,
        database: str = DEFAULT_DATABASE,
        manage_tables: bool = False,
        keep_routed: bool = False,
    ):
        """``keep_routed`` also stores every routed change, for ``routed``."""
        self.dim_rules = dim_rules
        self.store = StreamStore(store_root)
        self.database = database
        self.manage_tables = manage_tables
        self.keep_routed = keep_routed

    # -- writing ---------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        s = self.store
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        rule_msgs = batch.where(F.col("kind") == "rule").select(
            "seq", F.col("rule_value").alias("value")
        )
        st.write_partition(rule_msgs, s.rule_log, batch_id)
        prior_log = st.read_before(spark, s.rule_log, RULE_LOG_SCHEMA, batch_id).drop("batch_id")
        full_log = prior_log.unionByName(rule_msgs)
        versions = rule_ops.rule_intervals(self.dim_rules, full_log)

        changes = batch.where(F.col("kind") == "change").select("seq", "value")
        parsed = sync.parse_log(changes, self.database).persist(StorageLevel.MEMORY_AND_DISK)
        stored = Observation(f"stored-{batch_id}")
        valid = parsed.where(F.col("valid")).observe(
            stored, F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq")
        )
        # Sorted, so that a late rule's read skips the parts that hold other tables or positions.
        archived = valid.select("seq", "table", "value").sortWithinPartitions("table", "seq")
        st.write_partition(archived, s.changes, batch_id)

        spans = self._changed_spans(rule_msgs, prior_log, full_log)
        retired = self._retired(spark)
        if retired is not None:
            spans = spans.withColumn("lo", F.greatest("lo", F.lit(retired))).where("hi IS NULL OR hi > lo")
        spans = spans.persist()
        # Spans are rule metadata: one row per rule message new in this batch.
        bounds = spans.agg(
            F.min("lo").alias("lo"),
            F.when(F.count("*") == F.count("hi"), F.max("hi")).alias("hi"),
            F.collect_set("source_table").alias("tables"),
        ).first()
        to_route = parsed
        if bounds["lo"] is not None:
            st.write_partition(spans, s.voids, batch_id)
            if batch_id > 0:
                # Only batches whose stored positions meet the spans are read;
                # the semi-join on the partition column prunes the others.
                batches = s.commits.batches_within(spark, bounds["lo"], bounds["hi"], batch_id)
                below = F.lit(True) if bounds["hi"] is None else F.col("seq") < F.lit(bounds["hi"])
                earlier = (
                    st.read_table(spark, s.changes, CHANGE_SCHEMA)
                    .join(rule_side(batches), "batch_id", "left_semi")
                    .where((F.col("seq") > F.lit(bounds["lo"])) & below & F.col("table").isin(bounds["tables"]))
                    .drop("batch_id")
                )
                in_span = (
                    (F.col("table") == F.col("source_table"))
                    & (F.col("seq") > F.col("lo"))
                    & (F.col("hi").isNull() | (F.col("seq") < F.col("hi")))
                )
                again = earlier.join(rule_side(spans), in_span, "left_semi")
                again = again.select("seq", F.col("value").cast("binary").alias("value"))
                to_route = parsed.unionByName(sync.parse_log(again, self.database))

        classified = sync.route_parsed(to_route, versions)
        staged = sync.staged_rows(classified, carry=("source_table",))
        (
            staged.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "kind")
            .parquet(s.log)
        )
        if self.keep_routed:
            st.write_partition(sync.routed_rows(classified), s.routed, batch_id)
        s.commits.commit(spark, batch_id, stored.get.get("min_seq"), stored.get.get("max_seq"))
        for frame in (spans, parsed, batch):
            frame.unpersist()

    def _retired(self, spark: SparkSession) -> int | None:
        """The position up to which changes are no longer routed again."""
        if not st.path_exists(spark, self.store.retired):
            return None
        return st.read_table(spark, self.store.retired, RETIRED_SCHEMA).agg(F.max("seq")).first()[0]

    def retire(self, spark: SparkSession, seq: int) -> list[str]:
        """Stop routing changes at or before ``seq`` again when a rule arrives late.

        Such a rule then takes effect after ``seq``.  Call it between batches.
        Returns the folders of stored changes that no later batch will read,
        for their owner to delete.
        """
        last = self.store.commits.last(spark)
        if last is None:
            return []
        st.write_partition(spark.range(1).select(F.lit(seq).cast("bigint").alias("seq")), self.store.retired, last)
        kept = self.store.commits.batches_within(spark, self._retired(spark), None, last + 1)
        # One row for each batch.
        needed = {row.batch_id for row in kept.collect()}
        return [f"{self.store.changes}/batch_id={batch}" for batch in range(last + 1) if batch not in needed]

    @staticmethod
    def _changed_spans(rule_msgs: DataFrame, prior_log: DataFrame, full_log: DataFrame) -> DataFrame:
        """Seq spans ``(source_table, lo, hi)`` now governed by a new rule message.

        A message new in this batch at seq ``lo`` governs its table's changes
        up to the next message naming the table (``hi``, null when none).
        """
        new = rule_ops.rule_messages(rule_msgs).select("seq").join(
            rule_ops.rule_messages(prior_log).select("seq"), "seq", "left_anti"
        )
        by_table = Window.partitionBy("source_table").orderBy("seq")
        msgs = rule_ops.rule_messages(full_log).withColumn("hi", F.lead("seq").over(by_table))
        return msgs.join(new, "seq", "left_semi").select(
            "source_table", F.col("seq").alias("lo"), "hi"
        )

    def foreach_batch(self):
        return lambda frame, batch_id: self.process_batch(frame, batch_id)

    def start(
        self,
        change_stream: DataFrame,
        rule_stream: DataFrame,
        checkpoint: str,
        available_now: bool = True,
        processing_time: str | None = None,
        batch_function=None,
    ) -> StreamingQuery:
        """Start the sync query over both streams with its checkpoint."""
        writer = (
            tagged_union(change_stream, rule_stream)
            .writeStream.foreachBatch(batch_function or self.foreach_batch())
            .option("checkpointLocation", checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    # -- reading ---------------------------------------------------------

    def _live(self, spark: SparkSession, root: str, schema: str) -> DataFrame:
        """Committed rows of a store table minus those of voided spans."""
        commits = self.store.commits
        rows = commits.visible(spark, st.read_table(spark, root, schema))
        voids = commits.visible(spark, st.read_table(spark, self.store.voids, VOID_SCHEMA))
        voids = voids.select(
            F.col("source_table").alias("v_table"), "lo", "hi", F.col("batch_id").alias("v_batch")
        )
        voided = (
            (F.col("source_table") == F.col("v_table"))
            & (F.col("seq") > F.col("lo"))
            & (F.col("hi").isNull() | (F.col("seq") < F.col("hi")))
            & (F.col("batch_id") < F.col("v_batch"))
        )
        return rows.join(rule_side(voids), voided, "left_anti")

    def cell_log(self, spark: SparkSession) -> DataFrame:
        """Per-message cells and delete markers of every committed batch."""
        rows = self._live(spark, self.store.log, LOG_SCHEMA)
        return rows.where(F.col("kind") == "cell").drop("reason", "kind")

    def catalog(self, spark: SparkSession) -> DataFrame:
        """The sink tables that the committed rule messages leave, with their last reset."""
        log = self.store.commits.visible(spark, st.read_table(spark, self.store.rule_log, RULE_LOG_SCHEMA))
        actions = rule_ops.table_lifecycle(self.dim_rules, log.drop("batch_id"))
        return sinks.table_catalog(actions, rule_ops.SINK_NAME_PATTERN)

    def _resets(self, spark: SparkSession) -> DataFrame | None:
        return sync.table_resets(self.catalog(spark)) if self.manage_tables else None

    def compact(self, spark: SparkSession) -> str | None:
        """Fold every committed batch into a base copy of the sink tables.

        The previous base and the batches after it are folded into a new
        folder; a row in ``bases`` recording the last batch and the highest
        seq of all folded changes is written last, so readers use the base
        only once it is complete.  With table management on, live tables
        without cells exist too.  Returns the folder, or None before the first batch.
        """
        last = self.store.commits.last(spark)
        if last is None:
            return None
        target = sinks.new_folder(self.store.root)
        rows = self._latest(spark, last)
        if self.manage_tables:
            live = self.catalog(spark).where("live").select("sink_table", F.lit(False).alias("is_delete"))
            rows = rows.unionByName(live, allowMissingColumns=True)
        rows.hint("rebalance", "is_delete", "sink_table").write.partitionBy("is_delete", "sink_table").parquet(target)
        high = self.store.commits.max_seq(spark, last)
        record = spark.range(1).select(F.lit(target).alias("path"), F.lit(high).cast("bigint").alias("max_seq"))
        st.write_partition(record, self.store.bases, last)
        return target

    def compacted_cells(self, spark: SparkSession) -> DataFrame:
        """The sink tables of the latest base, as cells."""
        bases = st.read_table(spark, self.store.bases, BASE_SCHEMA).orderBy(F.col("batch_id").desc())
        latest = bases.first()
        if latest is None:
            return spark.createDataFrame([], sinks.CELL_SCHEMA)
        return self._base_rows(spark, latest["path"]).where(~F.col("is_delete")).select(*CELL_COLUMNS)

    @staticmethod
    def _base_rows(spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(BASE_ROWS_SCHEMA).parquet(path).where(F.col("row_key").isNotNull())

    def _usable_base(self, spark: SparkSession):
        """The latest complete base no later void reaches into, as (batch, path)."""
        bases = st.read_table(spark, self.store.bases, BASE_SCHEMA)
        latest = bases.orderBy(F.col("batch_id").desc()).limit(1).collect()
        if not latest:
            return None
        upto, path, high = latest[0]["batch_id"], latest[0]["path"], latest[0]["max_seq"]
        voids = self.store.commits.visible(spark, st.read_table(spark, self.store.voids, VOID_SCHEMA))
        reaching = voids.where((F.col("batch_id") > F.lit(upto)) & (F.col("lo") < F.lit(high)))
        if high is not None and reaching.limit(1).count() > 0:
            return None
        return upto, path

    def _latest(self, spark: SparkSession, last: int | None = None, skip_empty: bool = True) -> DataFrame:
        """Current cells and last deletes up to batch ``last``, folded onto a usable base if there is one.

        A base drops empty values, so keeping them takes the whole cell log.
        """
        log, resets = self.cell_log(spark), self._resets(spark)
        if last is not None:
            log = log.where(F.col("batch_id") <= F.lit(last))
        base = self._usable_base(spark) if skip_empty else None
        if base is None:
            cells = log.drop("batch_id", "source_table")
            return sync.latest_rows(cells, skip_empty, resets, tasks_for(cells, sync.CELLS_PER_TASK))
        upto, path = base
        later = log.where(F.col("batch_id") > F.lit(upto)).drop("batch_id", "source_table")
        return sync.latest_onto(self._base_rows(spark, path), later, skip_empty, resets)

    def current_cells(self, spark: SparkSession, skip_empty: bool = True) -> DataFrame:
        """Current dimension cells of every committed batch.

        With a usable base (see ``compact``) only the rows that later batches
        touch are folded; otherwise the whole cell log is.
        """
        return self._latest(spark, skip_empty=skip_empty).where(~F.col("is_delete")).select(*CELL_COLUMNS)

    def cells(self, spark: SparkSession) -> DataFrame:
        """Per-message cells, one per (seq, column) of each keyed upsert."""
        rows = self.cell_log(spark).where(~F.col("is_delete"))
        return rows.dropDuplicates(["seq", "column"]).select(*CELL_COLUMNS)

    def routed(self, spark: SparkSession) -> DataFrame:
        """Changes routed by the rule in force at their seq, if ``keep_routed`` is on."""
        return self._live(spark, self.store.routed, ROUTED_SCHEMA).select(*ROUTED_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Rejected message rows ``(seq, reason, value)`` of every committed batch."""
        rows = self._live(spark, self.store.log, LOG_SCHEMA).where(F.col("kind") == "reject")
        return rows.select("seq", "reason", "value")
