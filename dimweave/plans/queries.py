"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds ``db_changes``, ``dim_rules``, ``rule_changes`` and
``regional_orders`` as ``<name>.parquet``.  Jobs that store tables write
under a fresh folder below ``spark.checkpoint.dir`` and return what they
stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.operators import cells as cell_ops
from dimweave.operators import changes as change_ops
from dimweave.operators import rules as rule_ops
from dimweave.operators import routing, sinks, skew
from dimweave.operators.table_store import TableStore
from dimweave.plans import maintenance, sync
from dimweave.session import checkpoint_root, new_work_dir
from dimweave.sources.tables import read_changes, read_rule_changes, read_rules, read_table

# Fields of the product dimension's typed wide view.
PRODUCT_SKU_FIELDS = [
    ("id", "bigint"),
    ("spu_id", "bigint"),
    ("price", "decimal(16,2)"),
    ("sku_name", "string"),
    ("weight", "decimal(12,3)"),
    ("brand_id", "bigint"),
    ("category3_id", "bigint"),
    ("is_sale", "int"),
    ("stock_num", "int"),
    ("create_time", "timestamp"),
    ("attrs", "string"),
]


def _inputs(spark: SparkSession, folder: str):
    return read_changes(spark, folder), read_rules(spark, folder), read_rule_changes(spark, folder)


def _classified(spark: SparkSession, folder: str, static: bool = False) -> DataFrame:
    changes, rules, rule_changes = _inputs(spark, folder)
    versions = sync.rule_versions(rules, None if static else rule_changes)
    return sync.classify(changes, versions)


def midpoint_seq(changes: DataFrame) -> int:
    """A log position halfway through the change log's seq range; 0 for an empty log."""
    row = changes.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    return 0 if row["lo"] is None else int(row["lo"] + (row["hi"] - row["lo"]) // 2)


# --- messages -------------------------------------------------------------


def decode_values(spark: SparkSession, folder: str) -> DataFrame:
    return change_ops.decode_values(read_changes(spark, folder))


def parse_changes(spark: SparkSession, folder: str) -> DataFrame:
    return change_ops.parse_changes(read_changes(spark, folder))


def filter_changes(spark: SparkSession, folder: str) -> DataFrame:
    return change_ops.filter_changes(change_ops.parse_changes(read_changes(spark, folder)))


def dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    return change_ops.dedupe_messages(read_changes(spark, folder))


def change_volume_by_table(spark: SparkSession, folder: str) -> DataFrame:
    return change_ops.change_volume_by_table(change_ops.parse_changes(read_changes(spark, folder)))


def reject_changes(spark: SparkSession, folder: str) -> DataFrame:
    return sync.rejects(_classified(spark, folder))


def sync_audit(spark: SparkSession, folder: str) -> DataFrame:
    return sync.sync_audit(_classified(spark, folder))


def unrouted_tables(spark: SparkSession, folder: str) -> DataFrame:
    return sync.unrouted_tables(_classified(spark, folder))


def unlisted_columns(spark: SparkSession, folder: str) -> DataFrame:
    return sync.unlisted_columns(_classified(spark, folder))


# --- rules ----------------------------------------------------------------


def rule_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return rule_ops.rule_snapshot(read_rules(spark, folder))


def parse_rule_changes(spark: SparkSession, folder: str) -> DataFrame:
    return rule_ops.parse_rule_changes(read_rule_changes(spark, folder))


def snapshot_then_changes(spark: SparkSession, folder: str) -> DataFrame:
    return rule_ops.snapshot_then_changes(read_rules(spark, folder), read_rule_changes(spark, folder))


def current_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rule_ops.current_rules(read_rule_changes(spark, folder))


def rules_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    at = midpoint_seq(read_changes(spark, folder))
    return rule_ops.rules_with_fallback(read_rules(spark, folder), read_rule_changes(spark, folder), at)


def rule_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return rule_ops.rule_intervals(read_rules(spark, folder), read_rule_changes(spark, folder))


def validate_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rule_ops.validate_rules(read_rules(spark, folder), read_rule_changes(spark, folder))


def table_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Table actions of the rule log, applied to the sink tables of a new store.

    The tables of the start-up rules are created first, then the rule log's
    actions leave those that readers see in the end.  The returned rows are
    the actions.
    """
    actions = rule_ops.table_lifecycle(read_rules(spark, folder), read_rule_changes(spark, folder))
    store = TableStore(spark, new_work_dir(spark, "table_lifecycle"))
    for applied in (actions.where("seq IS NULL"), actions):
        store.apply(applied)
    return actions


def rule_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Current rules, written as the rule table and read back."""
    path = new_work_dir(spark, "rule_sync")
    current = rule_ops.rule_sync(read_rules(spark, folder), read_rule_changes(spark, folder))
    current.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rule_version_usage(spark: SparkSession, folder: str) -> DataFrame:
    changes, rules, rule_changes = _inputs(spark, folder)
    versions = rule_ops.rule_intervals(rules, rule_changes)
    return sync.rule_version_usage(sync.classify(changes, versions), versions)


# --- routing --------------------------------------------------------------


def route_changes(spark: SparkSession, folder: str) -> DataFrame:
    return sync.routed_rows(_classified(spark, folder, static=True))


def route_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return sync.routed_rows(_classified(spark, folder))


def prune_columns(spark: SparkSession, folder: str) -> DataFrame:
    routed = _classified(spark, folder).where(F.col("outcome").isin("missing_key", "delete", "upsert"))
    return routed.select(
        "seq", "op", "sink_table", "sink_family", "sink_row_key", F.col("pruned").alias("data")
    )


def row_keys(spark: SparkSession, folder: str) -> DataFrame:
    return sync.keyed_rows(_classified(spark, folder)).select("seq", "op", "sink_table", "row_key")


def to_cells(spark: SparkSession, folder: str) -> DataFrame:
    return routing.to_cells(sync.keyed_rows(_classified(spark, folder)))


# --- cells and dimension tables ------------------------------------------


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of all upserts; copies are left in, since merging cells removes them anyway."""
    return routing.to_cells(sync.keyed_rows(_classified(spark, folder)), distinct=False)


def upsert_cells(spark: SparkSession, folder: str) -> DataFrame:
    tasks = change_ops.tasks_for(read_changes(spark, folder))
    return cell_ops.upsert_cells(_cells(spark, folder), skip_empty=True, tasks=tasks)


def upsert_cells_keep_empty(spark: SparkSession, folder: str) -> DataFrame:
    tasks = change_ops.tasks_for(read_changes(spark, folder))
    return cell_ops.upsert_cells(_cells(spark, folder), skip_empty=False, tasks=tasks)


def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cell_ops.delete_rows(sync.keyed_rows(_classified(spark, folder)))


def _run(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    changes, rules, rule_changes = _inputs(spark, folder)
    if options.pop("static", False):
        rule_changes = None
    store = sync.run_sync(spark, changes, rules, rule_changes, new_work_dir(spark, name), **options)
    return sinks.read_sink_tables(spark, store.tables)


def dimension_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the whole log into stored sink tables; return every stored cell."""
    return _run(spark, folder, "dimension_sync")


def dimension_sync_static_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "dimension_sync_static_rules", static=True)


def dimension_sync_keep_empty(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "dimension_sync_keep_empty", skip_empty=False)


def dimension_sync_managed(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "dimension_sync_managed", manage_tables=True)


def multi_table_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write every sink table in one pass; each is then a view named after it."""
    changes, rules, rule_changes = _inputs(spark, folder)
    store = sync.run_sync(spark, changes, rules, rule_changes, new_work_dir(spark, "multi_table_sink"))
    stored = sinks.read_sink_tables(spark, store.tables)
    present = stored.select("sink_table").distinct().select(
        "sink_table", F.lit(True).alias("live"), F.lit(None).cast("bigint").alias("reset_seq"),
        F.lit(None).cast("array<string>").alias("families"), F.lit(None).cast("bigint").alias("last_seq"),
    )
    sinks.register_tables(spark, store.tables, present, rule_ops.SINK_NAME_PATTERN)
    return stored


def _current(spark: SparkSession, folder: str) -> DataFrame:
    changes, rules, rule_changes = _inputs(spark, folder)
    return sync.sync_cells(changes, rules, rule_changes)


def dimension_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Cells as they stood right after the midpoint of the log."""
    changes, rules, rule_changes = _inputs(spark, folder)
    at = midpoint_seq(changes)
    return sync.sync_cells(
        changes.where(F.col("seq") <= at), rules, rule_changes.where(F.col("seq") <= at)
    )


def dimension_changes_since(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in the dimension tables after the midpoint of the log.

    Cells and row deletes are rows of one reduction of the classified log, so
    the log is parsed once.
    """
    changes, rules, rule_changes = _inputs(spark, folder)
    at = midpoint_seq(changes)
    classified = sync.classify(changes, rule_ops.rule_intervals(rules, rule_changes))
    latest = sync.latest_rows(sync.explode_keyed(sync.keyed_rows(classified)), tasks=change_ops.tasks_for(changes))
    return cell_ops.changes_since(latest, at)


def dimension_table_stats(spark: SparkSession, folder: str) -> DataFrame:
    return cell_ops.dimension_table_stats(_current(spark, folder))


def dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cell_ops.dimension_rows(_current(spark, folder))


def dimension_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    return cell_ops.wide_view(_current(spark, folder), "dim_product_sku", PRODUCT_SKU_FIELDS)


def key_change_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return sync.key_change_orphans(_classified(spark, folder))


# --- skew -----------------------------------------------------------------

_ORDER_LINE = ["userid", "order_no", "product_no", "color_no", "sale_amount", "ts"]


def count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return skew.count_by_key(read_table(spark, folder, "regional_orders"), ["region"])


def salted_count(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_table(spark, folder, "regional_orders")
    return skew.salted_count(orders, ["region"], _ORDER_LINE)


def salted_sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_table(spark, folder, "regional_orders")
    return skew.salted_sum_and_count(orders, ["region"], "sale_amount", _ORDER_LINE)


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    return sync.keyed_rows(_classified(spark, folder)).select("seq", "op", "sink_table", "row_key")


def hot_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    return skew.hot_row_keys(_keyed(spark, folder))


def salted_change_count(spark: SparkSession, folder: str) -> DataFrame:
    return skew.salted_change_count(_keyed(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return skew.approx_hot_keys(_keyed(spark, folder))


# --- stored tables kept up to date ----------------------------------------


def dimension_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the first half of the log, store it, then merge the second half in.

    The first run stores its cells and all the rules it saw; the merge reads
    the later messages and the stored rules, and adds only the latest cells
    and deletes of the rows that those messages touch.
    """
    changes, rules, rule_changes = _inputs(spark, folder)
    at = midpoint_seq(changes)
    work = new_work_dir(spark, "dimension_incremental_merge")
    early_rules = rule_changes.where(F.col("seq") <= at)
    store = sync.run_sync(spark, changes.where(F.col("seq") <= at), rules, early_rules, work)
    early_rules.write.parquet(f"{store.root}/rule_log")
    rule_ops.rule_snapshot(rules).write.parquet(f"{store.root}/rules")
    seen_rules, seen_log = (spark.read.parquet(f"{store.root}/{name}") for name in ("rules", "rule_log"))
    versions = rule_ops.rule_intervals(
        seen_rules, seen_log.unionByName(rule_changes.where(F.col("seq") > at))
    )
    later = changes.where(F.col("seq") > at)
    keyed = sync.keyed_rows(sync.classify(later, versions))
    maintenance.merge_into(store.tables, keyed, tasks=change_ops.tasks_for(later))
    return maintenance.read_merged(spark, store.tables)


# --- the same results stated in SQL, as independent checks ---------------

COUNT_BY_KEY_SQL = """
SELECT region, count(*) AS cnt FROM regional_orders GROUP BY region
"""

SALTED_SUM_BY_KEY_SQL = """
SELECT region, CAST(sum(sale_amount) AS DECIMAL(26,2)) AS total, count(*) AS cnt
FROM regional_orders GROUP BY region
"""

RULE_SNAPSHOT_SQL = """
SELECT source_table, sink_table, sink_family, sink_columns, sink_row_key FROM dim_rules
"""

_RULE_MESSAGES_SQL = """
WITH msgs AS (
  SELECT DISTINCT seq, value FROM rule_changes WHERE value IS NOT NULL
), imaged AS (
  SELECT seq, json_extract_string(value, '$.op') AS op,
         CASE WHEN json_extract_string(value, '$.op') = 'd'
              THEN json_extract(value, '$.before') ELSE json_extract(value, '$.after') END AS img
  FROM msgs
), named AS (
  SELECT seq, op,
         json_extract_string(img, '$.source_table') AS source_table,
         json_extract_string(img, '$.sink_table') AS sink_table,
         json_extract_string(img, '$.sink_family') AS sink_family,
         json_extract_string(img, '$.sink_columns') AS sink_columns,
         json_extract_string(img, '$.sink_row_key') AS sink_row_key
  FROM imaged
)"""

CURRENT_RULES_SQL = _RULE_MESSAGES_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY seq DESC) AS rn FROM named
)
SELECT source_table, sink_table, sink_family, sink_columns, sink_row_key, seq
FROM ranked WHERE rn = 1 AND op <> 'd'
"""

RULE_SYNC_SQL = _RULE_MESSAGES_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY seq DESC) AS rn FROM named
)
SELECT source_table, sink_table, sink_family, sink_columns, sink_row_key, seq
FROM ranked WHERE rn = 1 AND op <> 'd'
UNION ALL
SELECT source_table, sink_table, sink_family, sink_columns, sink_row_key, CAST(NULL AS BIGINT) AS seq
FROM dim_rules r WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.source_table = r.source_table)
"""

RULE_INTERVALS_SQL = _RULE_MESSAGES_SQL + """
, versions AS (
  SELECT *, lead(seq) OVER (PARTITION BY source_table ORDER BY seq) AS valid_to FROM named
)
SELECT source_table, sink_table, sink_family, sink_columns, sink_row_key, seq AS valid_from, valid_to
FROM versions WHERE op IN ('r', 'c', 'u')
UNION ALL
SELECT r.source_table, r.sink_table, r.sink_family, r.sink_columns, r.sink_row_key,
       CAST(NULL AS BIGINT) AS valid_from,
       (SELECT min(n.seq) FROM named n WHERE n.source_table = r.source_table) AS valid_to
FROM dim_rules r
"""

PARSE_RULE_CHANGES_SQL = """
WITH imaged AS (
  SELECT seq, json_extract_string(value, '$.op') AS op,
         CASE WHEN json_extract_string(value, '$.op') = 'd'
              THEN json_extract(value, '$.before') ELSE json_extract(value, '$.after') END AS img
  FROM rule_changes WHERE value IS NOT NULL
)
SELECT seq, op,
       json_extract_string(img, '$.source_table') AS source_table,
       json_extract_string(img, '$.sink_table') AS sink_table,
       json_extract_string(img, '$.sink_family') AS sink_family,
       json_extract_string(img, '$.sink_columns') AS sink_columns,
       json_extract_string(img, '$.sink_row_key') AS sink_row_key
FROM imaged
"""
