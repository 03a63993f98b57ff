"""Web archives: legacy ARC files converted to WARC files, and WARC files read.

An ARC file opens with a version block whose header line, version number and
field names say how the header lines of its records are laid out; the last
field of each line is the length of the block that follows.  The conversion
gives every record what WARC needs and ARC lacks: an identifier made from the
archive's name and the record's position (so a repeated task gives the same
one), an ISO timestamp, a type and a payload digest.  Records that repeat the
payload of another one become ``revisit`` records without it.

Files may be plain or gzipped, as one member or one for each record; each is
read whole by one task.  Lines that are no header are skipped up to the next
one that is; a record cut off by the end of its file keeps what is there and
is marked as truncated.  A date that is not written with 14 digits is replaced
by that of the archive.  No files give no records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from dimweave.llm.tables import batch_of
from dimweave.session import cut

# Names of the header fields by version, for archives that don't list them.
ARC_FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
ARC_SCHEMA = (
    "record_id string, url string, ip string, captured string, mime string, truncated boolean, "
    "digest string, payload_bytes long, head binary, payload binary"
)
WARC_SCHEMA = (
    "record_id string, record_type string, url string, captured string, refers_to string, "
    "payload_digest string, payload_bytes long, head string, payload binary"
)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Most revisits that are sent to every task; each is a few fixed-length fields.
REVISITS_TO_BROADCAST = 100_000
_BATCH_BYTES = 4 << 20


def _opened(content: pa.Buffer) -> io.BufferedIOBase:
    stream = pa.BufferReader(content)
    return gzip.GzipFile(fileobj=stream) if content[:2].to_pybytes() == b"\x1f\x8b" else io.BufferedReader(stream)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's head, with the empty line after it, and its payload; other blocks have no head."""
    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[: end.end()], block[end.end() :]) if end else (b"", block)


def _timestamp(digits: bytes, instead: str) -> str:
    found = re.fullmatch(rb"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", digits)
    return "{}-{}-{}T{}:{}:{}Z".format(*(part.decode() for part in found.groups())) if found else instead


def arc_records(name: str, stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one ARC file as rows of ``ARC_SCHEMA``, its version block first."""
    fields, opened, at = ARC_FIELDS[1].split(), "1970-01-01T00:00:00Z", 0
    while line := stream.readline():
        offset, at = at, at + len(line)
        first = line.startswith(b"filedesc://")
        # A URL may hold spaces, so fields are counted from the end; the version is not known yet at first.
        parts = line.rstrip(b"\r\n").rsplit(b" ", 9 if first and line.count(b" ") >= 9 else len(fields) - 1)
        if len(parts) < 5 or not parts[-1].isdigit():
            continue
        length = int(parts[-1])
        block = stream.read(length)
        at += len(block)
        if first:
            described = block.decode("utf-8", "replace").splitlines()
            version = 2 if block.startswith(b"2") else 1
            fields = (described[1] if len(described) > 1 and described[1] else ARC_FIELDS[version]).split()
            opened = _timestamp(parts[2], opened)
        head, payload = _split_http(block)
        yield (
            uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{offset}").urn,
            parts[0].decode("utf-8", "replace"),
            parts[1].decode("utf-8", "replace"),
            _timestamp(parts[2], opened),
            parts[3].decode("utf-8", "replace"),
            len(block) < length,
            "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            len(payload),
            head,
            payload,
        )


def warc_records(name: str, stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one WARC file as rows of ``WARC_SCHEMA``."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while line := stream.readline().strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        head, payload = _split_http(stream.read(int(fields["content-length"])))
        method, _, value = fields.get("warc-payload-digest", "").partition(":")
        revisit = fields["warc-type"] == "revisit"
        yield (
            fields["warc-record-id"].strip("<>"),
            fields["warc-type"],
            fields.get("warc-target-uri"),
            fields.get("warc-date"),
            fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            base64.b32decode(value).hex() if method == "sha1" else None,
            int(fields.get("x-payload-length", len(payload))),
            head.decode("utf-8", "replace"),
            None if revisit else payload,
        )


def _read(spark: SparkSession, path: str, schema: str, records, payloads: bool) -> DataFrame:
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    out = to_arrow_schema(T.StructType.fromDDL(schema))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns):
                rows, held = [], 0
                for row in records(file.as_py().rsplit("/", 1)[-1], _opened(content.as_buffer())):
                    rows.append(row if payloads else (*row[:-1], None))
                    held += len(rows[-1][-1] or b"") + 500
                    if held > _BATCH_BYTES:
                        yield batch_of(rows, out)
                        rows, held = [], 0
                yield batch_of(rows, out)

    return files.mapInArrow(read, schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the ARC files in a folder; without ``payloads`` that column is null."""
    return _read(spark, path, ARC_SCHEMA, arc_records, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the WARC files in a folder; ``payload`` is null in a revisit."""
    return _read(spark, path, WARC_SCHEMA, warc_records, payloads)


def _revisits(records: DataFrame, prefer: Column, min_bytes: int) -> DataFrame:
    """``(record_id, kept_id, kept_date)`` for each HTTP response whose payload another one keeps."""
    large = records.where((F.col("payload_bytes") >= min_bytes) & (F.length("head") > 0)).select(
        "digest", "payload_bytes", F.struct(prefer.alias("rank"), "record_id", "captured").alias("own")
    )
    same = ["digest", "payload_bytes"]
    kept = large.groupBy(*same).agg(F.max("own").alias("kept"), F.count("*").alias("n")).where("n > 1")
    return (
        large.join(kept, same)
        .where("own.record_id != kept.record_id")
        .select("own.record_id", F.col("kept.record_id").alias("kept_id"), F.col("kept.captured").alias("kept_date"))
    )


def _rendered(record: DataFrame) -> DataFrame:
    """Each record as the text of a WARC record, up to the two line ends that close it."""
    http, revisit = F.length("head") > 0, F.col("kept_id").isNotNull()
    kind = (
        F.when(F.startswith("url", F.lit("filedesc://")), "warcinfo")
        .when(revisit, "revisit")
        .when(http, "response")
        .otherwise("resource")
    )
    mime = F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        ("WARC-Date", F.col("captured")),
        ("WARC-Target-URI", F.when(kind != "warcinfo", F.col("url"))),
        ("WARC-Filename", F.when(kind == "warcinfo", F.substring_index("url", "filedesc://", -1))),
        ("WARC-IP-Address", F.when(F.col("ip").rlike(r"^[0-9a-fA-F.:]{3,}$"), F.col("ip"))),
        ("WARC-Refers-To", F.concat(F.lit("<"), "kept_id", F.lit(">"))),
        ("WARC-Refers-To-Date", F.col("kept_date")),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("WARC-Truncated", F.when(F.col("truncated"), "disconnect")),
        ("WARC-Payload-Digest", F.col("digest")),
        ("X-Payload-Length", F.col("payload_bytes").cast("string")),
        ("Content-Type", mime),
        ("Content-Length", F.length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    head = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"))
    # The text writer copies the bytes of a string as they are.
    return record.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))


def convert_arc(
    spark: SparkSession, source: str, target: str, prefer: Column | None = None, min_bytes: int = 1000
) -> None:
    """Write the records of the ARC files in ``source`` as gzipped WARC files to the new folder ``target``.

    Of HTTP responses with equal payloads of at least ``min_bytes``, the one
    with the greatest ``prefer`` (a column over ``ARC_SCHEMA``, by default the
    record's identifier) keeps the payload and the others revisit it.
    Payloads are not shuffled unless there are very many revisits.
    """
    prefer = F.col("record_id") if prefer is None else prefer
    revisits = cut(_revisits(read_arc(spark, source, payloads=False), prefer, min_bytes))
    few = revisits.count() <= REVISITS_TO_BROADCAST
    records = read_arc(spark, source).join(F.broadcast(revisits) if few else revisits, "record_id", "left")
    _rendered(records).write.text(target, compression="gzip", lineSep="\r\n\r\n")
