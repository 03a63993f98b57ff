"""Strict, literal-preserving parsing of change-capture messages.

Spark's JSON routes normalise numbers (``from_json`` turns ``380.00`` into
``380.0``, the VARIANT route into ``380``) and accept trailing content such as
two objects in a row.  A dimension cell must keep the literal the producer
sent, and a message that is not exactly one JSON object, or that repeats a key
at any level, must be quarantined rather than half-applied.  This module holds
the one Python step, which does that parse; every other step of the
pipeline stays in built-in Spark expressions.  The parse runs through
``mapInArrow``, so rows travel to and from the Python worker as Arrow
batches and the parsed maps are built as Arrow arrays, not pandas objects.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Parsed form of one message.  ``ok`` is false for text that is not exactly one
# JSON object without repeated keys; the other fields are then null.
MESSAGE_TYPE = T.StructType(
    [
        T.StructField("ok", T.BooleanType()),
        T.StructField("database", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("data", T.MapType(T.StringType(), T.StringType())),
        T.StructField("old", T.MapType(T.StringType(), T.StringType())),
    ]
)


class _Literal(str):
    """A JSON number kept as the exact text it had in the message."""


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _unique_pairs(pairs):
    obj = dict(pairs)
    if len(obj) != len(pairs):
        raise ValueError("repeated key")
    return obj


_DECODER = json.JSONDecoder(
    parse_float=_Literal,
    parse_int=_Literal,
    parse_constant=_reject_constant,
    object_pairs_hook=_unique_pairs,
)

# A \uD800-\uDFFF escape can decode to a lone surrogate, which is not valid text.
_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89abcdefABCDEF]")
_SURROGATE = re.compile("[\ud800-\udfff]")


def _to_json(value) -> str:
    if isinstance(value, _Literal):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, dict):
        inner = ",".join(
            json.dumps(k, ensure_ascii=False) + ":" + _to_json(v) for k, v in value.items()
        )
        return "{" + inner + "}"
    return "[" + ",".join(_to_json(v) for v in value) + "]"


def value_text(value):
    """Text of a JSON value as a dimension cell stores it.

    Strings are unchanged, numbers keep their literal, booleans become
    ``true``/``false``, nested objects and arrays become JSON text, and JSON
    null stays null.
    """
    if value is None:
        return None
    if isinstance(value, str):
        return str(value)
    if value is True:
        return "true"
    if value is False:
        return "false"
    return _to_json(value)


def _text_map(value):
    if not isinstance(value, dict):
        return None
    return {k: value_text(v) for k, v in value.items()}


def _clean(text):
    if text is None:
        return None
    return _SURROGATE.sub("�", text)


def parse_message_text(text: str | None):
    """Parse one message; returns the fields of ``MESSAGE_TYPE`` as a tuple."""
    if text is None:
        return (None, None, None, None, None, None)
    try:
        obj = _DECODER.decode(text)
    except (ValueError, RecursionError):
        return (False, None, None, None, None, None)
    if not isinstance(obj, dict):
        return (False, None, None, None, None, None)
    fields = (
        True,
        value_text(obj.get("database")),
        value_text(obj.get("table")),
        value_text(obj.get("type")),
        _text_map(obj.get("data")),
        _text_map(obj.get("old")),
    )
    if _SURROGATE_ESCAPE.search(text):
        ok, db, tb, ty, data, old = fields
        fix = lambda m: None if m is None else {_clean(k): _clean(v) for k, v in m.items()}
        fields = (ok, _clean(db), _clean(tb), _clean(ty), fix(data), fix(old))
    return fields


PARSED_FIELDS = ["ok", "database", "table", "type", "data", "old"]

_MAP = pa.map_(pa.string(), pa.string())


def _map_array(maps: list) -> pa.Array:
    offsets = [0]
    keys: list = []
    items: list = []
    mask = []
    for m in maps:
        if m is None:
            mask.append(True)
        else:
            mask.append(False)
            keys.extend(m.keys())
            items.extend(m.values())
        offsets.append(len(keys))
    return pa.MapArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.array(keys, pa.string()),
        pa.array(items, pa.string()),
        type=_MAP,
        mask=pa.array(mask, pa.bool_()),
    )


# Parsed messages take many times their text, so a worker holds only this many at once.
MESSAGES_AT_ONCE = 1000


def _parse_batches(batches):
    parts = (batch.slice(k, MESSAGES_AT_ONCE) for batch in batches for k in range(0, batch.num_rows, MESSAGES_AT_ONCE))
    for batch in parts:
        texts = batch.column(batch.schema.get_field_index("value")).to_pylist()
        rows = [parse_message_text(t) for t in texts]
        columns = list(zip(*rows)) if rows else [[] for _ in PARSED_FIELDS]
        parsed = [
            pa.array(columns[0], pa.bool_()),
            pa.array(columns[1], pa.string()),
            pa.array(columns[2], pa.string()),
            pa.array(columns[3], pa.string()),
            _map_array(list(columns[4])),
            _map_array(list(columns[5])),
        ]
        yield pa.RecordBatch.from_arrays(
            list(batch.columns) + parsed, names=list(batch.schema.names) + PARSED_FIELDS
        )


def parse_messages(decoded: DataFrame) -> DataFrame:
    """Add the parsed fields of ``MESSAGE_TYPE`` as columns to decoded messages.

    ``decoded`` has a text column ``value``; all its columns are kept.  The
    parse runs in Arrow batches inside the tasks, and the parsed maps are
    built as Arrow arrays directly.  Null text gives a null ``ok``; malformed
    text gives ``ok = false`` and null fields.
    """
    out = T.StructType(list(decoded.schema.fields) + list(MESSAGE_TYPE.fields))
    return decoded.mapInArrow(_parse_batches, out)
