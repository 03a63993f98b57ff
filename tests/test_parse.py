"""Message parsing: literal text of values and strict one-object messages."""

import pyarrow as pa
import pytest

from dimweave.functions import json_text
from dimweave.functions.json_text import parse_message_text


def data_of(text):
    ok, _db, _tb, _ty, data, _old = parse_message_text(text)
    assert ok
    return data


def test_numbers_keep_their_literal():
    data = data_of('{"data":{"a":12.50,"b":10000000.00,"c":17,"d":-0.0,"e":1e3,"f":123456789012345678901234567890.5}}')
    assert data == {"a": "12.50", "b": "10000000.00", "c": "17", "d": "-0.0", "e": "1e3", "f": "123456789012345678901234567890.5"}


def test_strings_booleans_nulls_and_nested():
    data = data_of('{"data":{"s":" x ","t":true,"f":false,"n":null,"o":{"k":[1,2.50,"z"]},"u":"文具😀"}}')
    assert data["s"] == " x "
    assert data["t"] == "true" and data["f"] == "false"
    assert data["n"] is None
    assert data["o"] == '{"k":[1,2.50,"z"]}'
    assert data["u"] == "文具😀"


@pytest.mark.parametrize(
    "text",
    [
        "{bad",
        "[1,2]",
        '"x"',
        "null",
        '{"a":1}{"b":2}',
        '{"a":1,"a":2}',
        '{"data":{"id":1,"id":2}}',
        '{"data":{"o":{"k":1,"k":2}}}',
        '{"data":{"x":NaN}}',
        "",
    ],
)
def test_malformed(text):
    assert parse_message_text(text)[0] is False


def test_white_space_around_is_fine():
    ok, db, table, typ, data, _ = parse_message_text(' \n{"database":"shop","table":"t","type":"insert","data":{"id":1}}\t ')
    assert ok and db == "shop" and table == "t" and typ == "insert" and data == {"id": "1"}


def test_envelope_fields_absent_or_not_objects():
    ok, db, table, typ, data, old = parse_message_text('{"database":"shop","data":[1]}')
    assert ok and db == "shop" and table is None and typ is None and data is None and old is None


def test_null_text():
    assert parse_message_text(None)[0] is None


def test_lone_surrogate_escape_becomes_replacement():
    data = data_of('{"data":{"s":"a\\ud800b"}}')
    assert data["s"] == "a�b"


def test_a_worker_gives_back_its_messages_in_small_parts():
    texts = pa.array(['{"database": "shop", "data": {"id": %d}}' % k for k in range(2500)])
    parts = list(json_text._parse_batches([pa.record_batch([texts], names=["value"])]))
    assert max(part.num_rows for part in parts) <= json_text.MESSAGES_AT_ONCE
    ids = [dict(data)["id"] for part in parts for data in part.column("data").to_pylist()]
    assert ids == [str(k) for k in range(2500)]
