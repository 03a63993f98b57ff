"""ARC files of both versions, whole and damaged, converted to WARC and read back."""

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from dimweave.llm import archives

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def arc(version, records, names=None):
    """An archive of ``(url, date, type, block)`` records, made up for the test."""
    middle = " 200 - - 0 a.arc" if version == 2 else ""
    about = f"{version} 0 Test\n{names or (V2 if version == 2 else V1)}\n\n".encode()
    parts = [f"filedesc://a.arc 0.0.0.0 20010203040506 text/plain{middle} {len(about)}\n".encode() + about]
    for url, date, kind, block in records:
        parts.append(f"{url} 10.0.0.1 {date} {kind}{middle} {len(block)}\n".encode() + block + b"\n")
    return parts


@pytest.fixture
def convert(spark, tmp_path):
    def run(files, **options):
        source = tmp_path / "arc"
        source.mkdir()
        for name, content in files.items():
            (source / name).write_bytes(content)
        archives.convert_arc(spark, str(source), str(tmp_path / "warc"), **options)
        return archives.read_warc(spark, str(tmp_path / "warc")).collect()

    return run


def test_versions_and_payloads(convert):
    page, raw = b"<p>\r\n\r\nWARC/1.1\r\n\xff\x00</p>" * 60, b"1.2.3.4"
    one = [("http://a.test/x y", "20020101000000", "text/html", HTTP + page), ("dns:a.test", "2002", "text/dns", raw)]
    two = [("http://b.test/", "20030101000000", "text/html", HTTP + page), ("http://b.test/2", "20030101000001", "text/html", HTTP)]
    files = {
        "one.arc": b"".join(arc(1, one)),
        # One gzip member for each record.
        "two.arc.gz": b"".join(gzip.compress(part) for part in arc(2, two)),
    }
    rows = {row.url: row for row in convert(files, prefer=F.col("captured"))}
    assert len(rows) == 5 and rows[None].record_type == "warcinfo"
    kept, other = rows["http://b.test/"], rows["http://a.test/x y"]
    assert (kept.record_type, bytes(kept.payload), kept.captured) == ("response", page, "2003-01-01T00:00:00Z")
    assert (other.record_type, other.payload, other.refers_to) == ("revisit", None, kept.record_id)
    assert other.payload_digest == kept.payload_digest == hashlib.sha1(page).hexdigest()
    assert other.payload_bytes == len(page) and other.head == HTTP.decode()
    dns = rows["dns:a.test"]
    assert (dns.record_type, bytes(dns.payload), dns.captured) == ("resource", raw, "2001-02-03T04:05:06Z")
    assert (rows["http://b.test/2"].record_type, rows["http://b.test/2"].payload_bytes) == ("response", 0)


def test_plain_join_gives_the_same_types(convert, monkeypatch):
    monkeypatch.setattr(archives, "REVISITS_TO_BROADCAST", 0)
    page = HTTP + b"x" * 2000
    rows = convert({"a.arc": b"".join(arc(1, [(f"http://a.test/{k}", "20020101000000", "text/html", page) for k in range(9)]))})
    assert sorted(row.record_type for row in rows) == ["response"] + ["revisit"] * 8 + ["warcinfo"]


def test_small_payloads_stay(convert):
    page = HTTP + b"x" * 999
    rows = convert({"a.arc": b"".join(arc(1, [("http://a.test/", "20020101000000", "text/html", page)] * 2))})
    assert [row.record_type for row in rows].count("response") == 2


def test_damaged_archives():
    records = arc(2, [("http://a.test/", "x", "text/html", HTTP + b"one"), ("http://b.test/", "20020101000000", "t", b"0123456789")])
    broken = records[0] + b"no header\n\n" + records[1] + records[2][:-6]
    found = list(archives.arc_records("a", io.BytesIO(broken)))
    assert [(row[1], row[5], row[9]) for row in found[1:]] == [("http://a.test/", False, b"one"), ("http://b.test/", True, b"01234")]
    assert list(archives.arc_records("a", io.BytesIO(b""))) == []
    # The same bytes give the same identifiers, other places other ones.
    again = list(archives.arc_records("a", io.BytesIO(broken)))
    assert [row[0] for row in again] == [row[0] for row in found] and len({row[0] for row in found}) == 3
