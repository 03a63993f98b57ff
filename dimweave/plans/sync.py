"""The dimension sync: classify every message, then fold keyed changes into cells.

``classify`` is the single pass over the change log.  It decodes, parses and
validates each message, attaches the rule in force at its seq with one
broadcast join, prunes the payload and extracts the row key, and labels the
message with exactly one outcome.  Every job (sync, quarantine, audit,
routing reports) is a projection or aggregation of that pass, so a plan
parses each message once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimweave.operators import rules as rule_ops
from dimweave.operators import sinks
from dimweave.operators.cells import CELL_COLUMNS, largest_per_cell
from dimweave.operators.changes import DEFAULT_DATABASE, decoded_text, is_valid_change, tasks_for, with_parsed
from dimweave.operators.routing import (
    ROUTED_COLUMNS,
    attach_rule,
    first_family,
    has_key,
    listed_columns,
    prune,
    row_key,
    rule_side,
)
from dimweave.operators.rules import RULE_FIELDS
from dimweave.session import cut

# Outcomes of a message, in the order they are decided.
OUTCOMES = ["null_value", "malformed", "invalid", "unrouted", "missing_key", "delete", "upsert"]
REJECT_REASONS = ["malformed", "missing_key"]


def static_versions(dim_rules: DataFrame) -> DataFrame:
    """Start-up rules as versions in force over the whole log."""
    return rule_ops.rule_snapshot(dim_rules).select(
        *RULE_FIELDS,
        F.lit(None).cast("bigint").alias("valid_from"),
        F.lit(None).cast("bigint").alias("valid_to"),
    )


def rule_versions(dim_rules: DataFrame, rule_changes: DataFrame | None) -> DataFrame:
    """Rule versions with validity intervals; fixed rules when there is no log."""
    if rule_changes is None:
        return static_versions(dim_rules)
    return rule_ops.rule_intervals(dim_rules, rule_changes)


def parse_log(
    changes: DataFrame, database: str = DEFAULT_DATABASE, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Decode and parse every change-log row once; flag valid row changes.

    Columns: seq, value (decoded text, null for tombstones), ok, database,
    table, type, data, old, valid, and the ``carry`` columns of ``changes``.
    """
    decoded = changes.select(
        *carry, "seq", F.when(F.col("value").isNotNull(), decoded_text(F.col("value"))).alias("value")
    )
    parsed = with_parsed(decoded)
    return parsed.withColumn("valid", F.coalesce("ok", F.lit(False)) & is_valid_change(database))


def route_parsed(parsed: DataFrame, versions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Attach the rule in force, prune, key and label parsed rows with an outcome.

    ``parsed`` is ``parse_log`` output; ``versions`` has rule fields with
    ``valid_from``/``valid_to``.
    """
    joined = attach_rule(parsed, versions)
    # The key is read after pruning: it counts only when its column is listed.
    # Testing the list directly keeps the (interpreted) map_filter out of the
    # outcome, so filters on the outcome do not evaluate it a second time.
    key_listed = F.array_contains(listed_columns(F.col("sink_columns")), F.col("sink_row_key"))
    joined = joined.withColumn(
        "row_key", F.when(key_listed, row_key(F.col("data"), F.col("sink_row_key")))
    )
    pruned = F.when(F.col("source_table").isNotNull(), prune(F.col("data"), F.col("sink_columns")))
    joined = joined.withColumn("pruned", pruned)
    outcome = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.coalesce(F.col("ok"), F.lit(False)), F.lit("malformed"))
        .when(~F.col("valid"), F.lit("invalid"))
        .when(F.col("source_table").isNull(), F.lit("unrouted"))
        .when(~F.coalesce(has_key(F.col("row_key")), F.lit(False)), F.lit("missing_key"))
        .when(F.col("type") == "delete", F.lit("delete"))
        .otherwise(F.lit("upsert"))
    )
    return joined.select(
        *carry,
        "seq",
        "value",
        outcome.alias("outcome"),
        "database",
        "table",
        F.col("type").alias("op"),
        "data",
        "old",
        *RULE_FIELDS,
        "valid_from",
        "pruned",
        "row_key",
    )


def classify(changes: DataFrame, versions: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Every change-log row with its outcome, rule, pruned payload and row key.

    ``changes``: ``(seq, value binary, ...)``.  Columns: seq, value (decoded
    text), outcome, database, table, op, data (full payload), old, the rule
    fields, valid_from, pruned (payload limited to listed columns), row_key.
    """
    return route_parsed(parse_log(changes, database), versions)


def rejects(classified: DataFrame) -> DataFrame:
    """Quarantine rows ``(seq, reason, value)``: one per rejected message row."""
    return classified.where(F.col("outcome").isin(REJECT_REASONS)).select(
        "seq", F.col("outcome").alias("reason"), "value"
    )


def routed_rows(classified: DataFrame) -> DataFrame:
    """Valid changes that a rule routed, with the full payload."""
    return classified.where(F.col("outcome").isin("missing_key", "delete", "upsert")).select(
        *ROUTED_COLUMNS
    )


def keyed_rows(classified: DataFrame) -> DataFrame:
    """Routed changes with a row key: ``(seq, op, sink_table, sink_family, row_key, data)``."""
    return classified.where(F.col("outcome").isin("delete", "upsert")).select(
        "seq", "op", "sink_table", "sink_family", "row_key", F.col("pruned").alias("data")
    )


def explode_keyed(keyed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per cell of each keyed upsert and one marker row per delete.

    Columns: the ``carry`` columns, then sink_table, row_key, family, seq,
    is_delete, column, value.  A delete's marker has a null column; null
    payload values form no cell.
    """
    is_delete = F.col("op") == "delete"
    rows = keyed.select(
        *carry,
        "sink_table",
        "row_key",
        first_family(F.col("sink_family")).alias("family"),
        "seq",
        is_delete.alias("is_delete"),
        F.explode_outer(F.when(~is_delete, F.col("data"))).alias("column", "value"),
    )
    return rows.where(F.col("is_delete") | (F.col("column").isNotNull() & F.col("value").isNotNull()))


def reduce_exploded(rows: DataFrame, skip_empty: bool = True, tasks: int | None = None) -> DataFrame:
    """Reduce exploded rows to a few per row key, with the row's last delete.

    One partial aggregation per (sink_table, row_key, column) keeps the latest
    cell (``w``) and the latest delete (``delete_seq``; delete markers have a
    null column), then a window over those reduced rows gives each row's
    ``cutoff``, its last delete.  ``tasks``: see ``largest_per_cell``.
    """
    if skip_empty:
        rows = rows.where(F.col("is_delete") | (F.col("value") != ""))
    largest = {
        "w": F.when(~F.col("is_delete"), F.struct("seq", "value", "family")),
        "delete_seq": F.when(F.col("is_delete"), F.col("seq")),
    }
    reduced = largest_per_cell(rows, largest, tasks)
    per_row = Window.partitionBy("sink_table", "row_key")
    return reduced.withColumn("cutoff", F.max("delete_seq").over(per_row))


def latest_rows(
    rows: DataFrame, skip_empty: bool = True, resets: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Current cells and last deletes, in the form of ``explode_keyed`` rows.

    Folding these together with any other rows, earlier or later ones, gives
    what folding all rows would: they are all that a store has to keep.
    """
    reduced = reduce_exploded(rows, skip_empty, tasks)
    is_delete = F.col("delete_seq").isNotNull()
    cutoff = F.col("cutoff")
    if resets is not None:
        reduced = reduced.join(rule_side(resets), "sink_table", "left")
        cutoff = F.greatest(cutoff, F.col("reset_seq"))
    current = F.col("w").isNotNull() & (cutoff.isNull() | (F.col("w.seq") > cutoff))
    return reduced.where(is_delete | current).select(
        "sink_table",
        "row_key",
        F.col("w.family").alias("family"),
        F.coalesce("delete_seq", "w.seq").alias("seq"),
        is_delete.alias("is_delete"),
        "column",
        F.col("w.value").alias("value"),
    )


# Most touched rows whose keys, eight bytes each, are sent to every task.
TOUCHED_ROWS = 5_000_000


def latest_onto(
    base: DataFrame, later: DataFrame, skip_empty: bool = True, resets: DataFrame | None = None
) -> DataFrame:
    """``latest_rows`` of both, where ``base`` is such a result already.

    A hash of the keys in ``later`` splits the base: rows that it touches are
    folded, the others pass through without a shuffle.  Two keys with one hash
    only mean that a row is folded needlessly.
    """
    key = F.xxhash64("sink_table", "row_key")
    keys = cut(later.select(key.alias("_key")).distinct())
    if keys.count() > TOUCHED_ROWS:
        return latest_rows(base.unionByName(later), skip_empty, resets)
    keys, same = F.broadcast(keys), key == F.col("_key")
    touched = base.join(keys, same, "left_semi").unionByName(later)
    others = base.join(keys, same, "left_anti")
    if resets is not None:
        others = others.join(rule_side(resets), "sink_table", "left")
        gone = ~F.col("is_delete") & (F.col("seq") <= F.col("reset_seq"))
        others = others.where(~F.coalesce(gone, F.lit(False))).drop("reset_seq")
    return others.unionByName(latest_rows(touched, skip_empty, resets))


def fold_exploded(
    rows: DataFrame, skip_empty: bool = True, resets: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Current cells from exploded cell and delete-marker rows.

    The reduction (see ``reduce_exploded``) keeps a few rows per key, so a
    key holding most of the log costs one row per map task.  ``resets`` holds
    the last drop of each table.
    """
    return latest_rows(rows, skip_empty, resets, tasks).where(~F.col("is_delete")).select(*CELL_COLUMNS)


def fold_keyed(
    keyed: DataFrame, skip_empty: bool = True, resets: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Fold keyed changes into current cells in one pass over ``keyed``."""
    return fold_exploded(explode_keyed(keyed), skip_empty, resets, tasks)


def sync_cells(
    changes: DataFrame,
    dim_rules: DataFrame,
    rule_changes: DataFrame | None,
    *,
    database: str = DEFAULT_DATABASE,
    skip_empty: bool = True,
    manage_tables: bool = False,
) -> DataFrame:
    """Current dimension cells of a change log, as a lazy DataFrame."""
    classified = classify(changes, rule_versions(dim_rules, rule_changes), database)
    resets = None
    if manage_tables and rule_changes is not None:
        resets = table_resets(sinks.table_catalog(rule_ops.table_lifecycle(dim_rules, rule_changes), rule_ops.SINK_NAME_PATTERN))
    return fold_keyed(keyed_rows(classified), skip_empty, resets, tasks_for(changes))


def table_resets(catalog: DataFrame) -> DataFrame:
    """Per sink table, the seq of its last drop or recreate (small, one row per table)."""
    return catalog.where(F.col("reset_seq").isNotNull()).select("sink_table", "reset_seq")


STAGED_SCHEMA = (
    "seq bigint, sink_table string, row_key string, family string, is_delete boolean, "
    "column string, value string, reason string, kind string"
)


def staged_rows(classified: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One pass of the classified log as rows to store before folding.

    ``kind='cell'`` rows are per-message cells and delete markers (see
    ``explode_keyed``); ``kind='reject'`` rows carry the seq, the reason and
    the message text in ``value``.  ``carry`` columns are kept on every row.
    """
    keep = classified.where(F.col("outcome").isin(*REJECT_REASONS, "delete", "upsert"))
    is_reject = F.col("outcome").isin(REJECT_REASONS)
    is_delete = F.col("outcome") == "delete"
    entries = F.when(F.col("outcome") == "upsert", F.col("pruned"))
    rows = keep.select(
        *carry,
        "seq",
        "sink_table",
        "row_key",
        first_family(F.col("sink_family")).alias("family"),
        is_delete.alias("is_delete"),
        F.when(is_reject, F.col("value")).alias("_text"),
        F.when(is_reject, F.col("outcome")).alias("reason"),
        F.explode_outer(entries).alias("column", "_value"),
    )
    rows = rows.where(
        F.col("reason").isNotNull() | F.col("is_delete") | (F.col("column").isNotNull() & F.col("_value").isNotNull())
    )
    return rows.select(
        *carry,
        "seq",
        F.when(F.col("reason").isNull(), F.col("sink_table")).alias("sink_table"),
        F.when(F.col("reason").isNull(), F.col("row_key")).alias("row_key"),
        F.when(F.col("reason").isNull(), F.col("family")).alias("family"),
        "is_delete",
        "column",
        F.coalesce(F.col("_text"), F.col("_value")).alias("value"),
        "reason",
        F.when(F.col("reason").isNotNull(), F.lit("reject")).otherwise(F.lit("cell")).alias("kind"),
    )


# Most stored cells that one task of the fold reads and sorts in memory.
CELLS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SyncStore:
    """Locations written by one sync run."""

    root: str

    @property
    def tables(self) -> str:
        return f"{self.root}/tables"

    @property
    def staged(self) -> str:
        return f"{self.root}/staged"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/staged/kind=reject"

    @property
    def catalog(self) -> str:
        return f"{self.root}/catalog"


def latest_store(spark: SparkSession, store_root: str) -> SyncStore | None:
    """What the last complete run under ``store_root`` stored."""
    root = sinks.latest_complete(spark, store_root)
    return None if root is None else SyncStore(root)


def read_staged(spark: SparkSession, store: SyncStore, kind: str) -> DataFrame:
    frame = spark.read.schema(STAGED_SCHEMA).parquet(store.staged)
    return frame.where(F.col("kind") == kind)


def run_sync(
    spark: SparkSession,
    changes: DataFrame,
    dim_rules: DataFrame,
    rule_changes: DataFrame | None,
    store_root: str,
    *,
    database: str = DEFAULT_DATABASE,
    skip_empty: bool = True,
    manage_tables: bool = False,
) -> SyncStore:
    """Run the sync as a job: stage the log once, then fold it into sink tables.

    The first write parses every message once and stores its cells, delete
    markers and rejects under ``staged`` (partitioned by kind); the reject
    partition is the quarantine.  With ``manage_tables`` the table catalog is
    written too, and every live sink table exists, empty or not.  The fold
    then reads only the staged cells, so a lost executor costs a re-read of
    stored files, not a re-parse.

    Each run writes a new folder below ``store_root`` and marks it complete
    last.  Readers take the last complete one (``latest_store``), so nothing
    of an earlier run stays behind in the tables.
    """
    store = SyncStore(sinks.new_folder(store_root))
    classified = classify(changes, rule_versions(dim_rules, rule_changes), database)
    staged_rows(classified).write.partitionBy("kind").parquet(store.staged)
    resets = live = None
    if manage_tables and rule_changes is not None:
        actions = rule_ops.table_lifecycle(dim_rules, rule_changes)
        sinks.write_catalog(sinks.table_catalog(actions, rule_ops.SINK_NAME_PATTERN), store.catalog)
        catalog = sinks.read_catalog(spark, store.catalog)
        resets = table_resets(catalog)
        live = catalog.where(F.col("live"))
    # Stored cells take little space, so a task would read very many of them.
    cells = read_staged(spark, store, "cell").drop("reason", "kind")
    folded = fold_exploded(cells, skip_empty, resets, tasks_for(cells, CELLS_PER_TASK))
    sinks.write_sink_tables(folded, store.tables, live)
    sinks.mark_complete(spark, store.root)
    return store


def read_quarantine(spark: SparkSession, store: SyncStore) -> DataFrame:
    """The quarantine of a sync run: ``(seq, reason, value)``."""
    return read_staged(spark, store, "reject").select("seq", "reason", "value")


def sync_audit(classified: DataFrame) -> DataFrame:
    """Messages per outcome; every outcome is present, possibly with 0."""
    spark = classified.sparkSession
    all_outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    counts = classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
    return all_outcomes.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages")
    )


def unrouted_tables(classified: DataFrame) -> DataFrame:
    """Valid changes that no rule routed, per table."""
    return (
        classified.where(F.col("outcome") == "unrouted")
        .groupBy("table")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def unlisted_columns(classified: DataFrame) -> DataFrame:
    """Payload columns that routed changes carry but their rule does not list.

    Keys are exploded before anything is shuffled, and copies of a message
    count once through a distinct count of seq, which Spark pre-aggregates
    per (table, column, seq) on the map side.
    """
    routed = classified.where(F.col("outcome").isin("missing_key", "delete", "upsert"))
    dropped = routed.select(
        "table", "seq", F.explode(F.map_keys("data")).alias("column"),
        F.split(F.col("sink_columns"), ",").alias("_items"),
    ).where(~F.coalesce(F.array_contains(F.col("_items"), F.col("column")), F.lit(False)))
    return dropped.groupBy("table", "column").agg(
        F.count_distinct("seq").alias("messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def rule_version_usage(classified: DataFrame, versions: DataFrame) -> DataFrame:
    """Changes each rule version routed and how many it rejected as missing_key.

    Start-up versions have a null ``valid_from``, so the version key is
    matched null-safely.
    """
    routed = classified.where(F.col("outcome").isin("missing_key", "delete", "upsert"))
    usage = routed.groupBy("source_table", "valid_from").agg(
        F.count(F.lit(1)).alias("routed"),
        F.count(F.when(F.col("outcome") == "missing_key", 1)).alias("missing_key"),
    ).select(
        F.col("source_table").alias("u_table"), F.col("valid_from").alias("u_from"), "routed", "missing_key"
    )
    same_version = (F.col("source_table") == F.col("u_table")) & F.col("valid_from").eqNullSafe(F.col("u_from"))
    return versions.select("source_table", "valid_from", "sink_table").join(
        usage, same_version, "left"
    ).select(
        "source_table",
        "valid_from",
        "sink_table",
        F.coalesce(F.col("routed"), F.lit(0)).cast("bigint").alias("routed"),
        F.coalesce(F.col("missing_key"), F.lit(0)).cast("bigint").alias("missing_key"),
    )


def key_change_orphans(classified: DataFrame) -> DataFrame:
    """Routed updates whose old image names a different row key.

    The keys of all routed changes, without payloads, are written once to the
    checkpoint folder; both the moves and the rows that still exist are read
    from there, so the log is parsed once.
    """
    routed = classified.where(F.col("outcome").isin("missing_key", "delete", "upsert"))
    writes = F.exists(F.map_values("pruned"), lambda v: v.isNotNull() & (v != ""))
    keys = cut(
        routed.select(
            "seq",
            "op",
            "outcome",
            "sink_table",
            "row_key",
            F.try_element_at("old", "sink_row_key").alias("old_key"),
            F.try_element_at("data", "sink_row_key").alias("new_key"),
            F.coalesce(writes, F.lit(False)).alias("writes"),
        )
    )
    moved = keys.where(
        (F.col("op") == "update")
        & F.col("old_key").isNotNull()
        & ~F.col("old_key").eqNullSafe(F.col("new_key"))
    ).dropDuplicates(["seq"])
    written = F.max(F.when((F.col("outcome") == "upsert") & F.col("writes"), F.col("seq")))
    deleted = F.max(F.when(F.col("outcome") == "delete", F.col("seq")))
    stored = (
        keys.where("outcome != 'missing_key'")
        .groupBy("sink_table", F.col("row_key").alias("old_key"))
        .agg((written > F.coalesce(deleted, F.lit(-(2**63)))).alias("_kept"))
    )
    return moved.join(stored, ["sink_table", "old_key"], "left").select(
        "seq",
        "sink_table",
        "old_key",
        "new_key",
        F.coalesce("_kept", F.lit(False)).alias("old_row_kept"),
    )
