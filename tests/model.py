"""A sequential, single-process replay of the sync used as a brute-force check.

It walks both logs in seq order with a dictionary of rules and a dictionary
of dimension rows, exactly as a record-at-a-time consumer would.  It shares
only the message parser with the library, which has its own unit tests.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from dimweave.functions.json_text import parse_message_text

RULE_FIELDS = ["source_table", "sink_table", "sink_family", "sink_columns", "sink_row_key"]
ROW_TYPES = {"insert", "update", "delete", "bootstrap-insert"}


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", errors="replace")


def replay(
    changes: list[dict],
    dim_rules: list[dict],
    rule_changes: list[dict] | None,
    *,
    database: str = "shop",
    skip_empty: bool = True,
    manage_tables: bool = False,
    upto: int | None = None,
):
    """Return (cells, rejects, outcomes) after replaying the logs in seq order."""
    rules = {r["source_table"]: {f: r[f] for f in RULE_FIELDS} for r in dim_rules}
    versions = {t: None for t in rules}
    usage = {}
    events = [(c["seq"], 1, c) for c in changes]
    if rule_changes is not None:
        events += [(r["seq"], 0, r) for r in rule_changes]
    events.sort(key=lambda e: (e[0], e[1]))
    tables: dict[str, dict[str, dict[str, tuple]]] = {}
    rejects = []
    outcomes = []
    routed = []
    unrouted = []
    seen_rule_seqs = set()
    for seq, kind, row in events:
        if upto is not None and seq > upto:
            continue
        if kind == 0:
            if row["value"] is None or seq in seen_rule_seqs:
                continue
            seen_rule_seqs.add(seq)
            msg = json.loads(row["value"])
            op = msg.get("op")
            if op == "d":
                before = msg.get("before") or {}
                rules.pop(before.get("source_table"), None)
                if manage_tables:
                    _reset(tables, before.get("sink_table"))
            else:
                after = msg.get("after") or {}
                rules[after.get("source_table")] = {f: after.get(f) for f in RULE_FIELDS}
                versions[after.get("source_table")] = seq
                if manage_tables and op not in ("r", "c"):
                    _reset(tables, after.get("sink_table"))
            continue
        text = decode(row["value"])
        if text is None:
            outcomes.append("null_value")
            continue
        ok, db, table, typ, data, _old = parse_message_text(text)
        if not ok:
            outcomes.append("malformed")
            rejects.append((seq, "malformed", text))
            continue
        if not (db == database and typ in ROW_TYPES and data and any(v is not None for v in data.values())):
            outcomes.append("invalid")
            continue
        rule = rules.get(table)
        if rule is None:
            outcomes.append("unrouted")
            unrouted.append((seq, table))
            continue
        version = (table, versions.get(table))
        used = usage.setdefault(version, [0, 0])
        used[0] += 1
        listed = [c for c in (rule["sink_columns"] or "").split(",") if c != ""]
        pruned = {k: v for k, v in data.items() if k in listed}
        key = pruned.get(rule["sink_row_key"]) if rule["sink_row_key"] is not None else None
        routed.append((seq, typ, rule["sink_table"], tuple(sorted(pruned.items())), key))
        if key is None or key == "":
            outcomes.append("missing_key")
            used[1] += 1
            rejects.append((seq, "missing_key", text))
            continue
        sink = rule["sink_table"]
        family = None if rule["sink_family"] is None else rule["sink_family"].split(",")[0]
        if typ == "delete":
            outcomes.append("delete")
            tables.get(sink, {}).pop(key, None)
            continue
        outcomes.append("upsert")
        stored = tables.setdefault(sink, {}).setdefault(key, {})
        for col, val in pruned.items():
            if val is None or (skip_empty and val == ""):
                continue
            stored[col] = (val, seq, family)
    cells = {
        (sink, key, fam, col, val, s)
        for sink, rows in tables.items()
        for key, cols in rows.items()
        for col, (val, s, fam) in cols.items()
    }
    replay.usage = usage
    replay.routed = routed
    replay.unrouted = unrouted
    return cells, rejects, outcomes


def _reset(tables, sink):
    if sink is not None and _is_identifier(sink):
        tables.pop(sink, None)


def _is_identifier(name: str) -> bool:
    import re

    return re.fullmatch(r"[a-z][a-z0-9_]*", name) is not None


def walk(folder):
    """Valid shop changes in log order with their sink row (or None) and all dimension rows after them."""
    rules = {r["source_table"]: r for r in load(folder, "dim_rules")}
    events = {(r["seq"], 0): r for r in load(folder, "rule_changes") if r["value"] is not None}
    events |= {(c["seq"], 1): c for c in load(folder, "db_changes") if c["value"] is not None}
    tables = defaultdict(lambda: defaultdict(dict))
    for (seq, kind), event in sorted(events.items()):
        if kind == 0:
            message = json.loads(event["value"])
            if message["op"] == "d":
                rules.pop(message["before"]["source_table"], None)
            else:
                rules[message["after"]["source_table"]] = message["after"]
            continue
        ok, database, table, op, data, _ = parse_message_text(decode(event["value"]))
        if not ok or database != "shop" or op not in ROW_TYPES or not any(v is not None for v in (data or {}).values()):
            continue
        place, rule = None, rules.get(table)
        if rule is not None:
            listed = set(filter(None, rule["sink_columns"].split(",")))
            key = data.get(rule["sink_row_key"]) if rule["sink_row_key"] in listed else None
            if key:
                place = (rule["sink_table"], key)
                if op == "delete":
                    tables[place[0]].pop(key, None)
                else:
                    new = {c: (v, seq) for c, v in data.items() if c in listed and v}
                    if new:
                        tables[place[0]][key].update(new)
        yield seq, table, op, data, place, tables


def facts(folder, table):
    """First inserts of a fact table with a reader of the dimension rows as they stand then."""
    found = {}
    for seq, name, op, data, _, tables in walk(folder):
        if name == table and op in ("insert", "bootstrap-insert") and data.get("id") and data["id"] not in found:
            cell = lambda sink, key, column: tables[sink].get(key, {}).get(column, (None,))[0] if key else None
            yield data["id"], seq, data, cell
            found[data["id"]] = seq


def number(text, places):
    """A plain decimal literal, rounded; None for other texts."""
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    return Decimal(text).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
