"""Legacy web archives (ARC) converted to WARC, and WARC archives read back.

An ARC archive opens with a record that names its version and the fields of its
header lines. The last field is the record's length in bytes, so content is cut
out by declared length and may hold anything. Each record becomes a WARC record
with an identifier derived from the archive's name and the record's place, so
that a repeated task writes the same one; with its date as a timestamp, its
type by what the record holds, and the digest of its payload.

A payload that was archived several times is written once, as a response. The
other records revisit it and leave the payload out.

Archives are written by Spark's text writer, each record as a gzip member of
its own. The writer ends each value with a separator, for which an empty gzip
member stands: readers skip it.
"""

from __future__ import annotations

import io
import re
import zlib
from base64 import b16decode, b32decode, b32encode
from calendar import monthrange
from collections.abc import Iterator
from gzip import GzipFile
from hashlib import sha1, sha256
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.sources.workspace import stored

#: Fields of a header line by archive version, for archives that do not name them.
FIELDS = {
    b"1": b"URL IP-address Archive-date Content-type Archive-length",
    b"2": b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
FLUSH_BYTES = 1 << 23
FILE_RECORDS = 10_000  # records in one archive at most
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_RECORD = (
    "record_id string, type string, url string, ip string, date string, content_type string, http binary, headers map<string,string>, "
    "payload binary, payload_key binary, truncated boolean"
)
WARC_RECORD = (
    "record_id string, type string, url string, date string, refers_to string, headers map<string,string>, payload binary, "
    "payload_bytes long, payload_digest string, intact boolean"
)


def _opened(content: bytes) -> io.BufferedIOBase:
    """An archive as a plain stream, whether or not its records are compressed."""
    raw = io.BytesIO(content)
    return io.BufferedReader(GzipFile(fileobj=raw), 1 << 16) if content[:2] == b"\x1f\x8b" else raw


def _line(stream: io.BufferedIOBase) -> bytes:
    """The next line; empty at the end, also where a compressed archive is cut short or damaged."""
    try:
        return stream.readline()
    except (EOFError, OSError, zlib.error):
        return b""


def _taken(stream: io.BufferedIOBase, size: int) -> bytes:
    """Up to ``size`` bytes, fewer if the archive ends or is damaged before."""
    parts, left = [], size
    while left:
        try:
            part = stream.read(min(left, 1 << 20))
        except (EOFError, OSError, zlib.error):
            break
        if not part:
            break
        parts.append(part)
        left -= len(part)
    return b"".join(parts)


def _http(block: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """HTTP header, its fields by lower-case name, and payload of a record's content; content without a header is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", {}, block
    end = re.search(rb"\r?\n\r?\n", block)
    head, payload = (block[: end.end()], block[end.end() :]) if end else (block, b"")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").splitlines()[1:])
    return head, {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}, payload


def timestamp(digits: str) -> str:
    """A WARC timestamp from the digits ``yyyyMMddHHmmss``; missing or impossible parts become the earliest possible."""
    digits = digits if digits.isascii() and digits.isdigit() else ""
    parts, ranges = [], [(4, 1, 9999), (2, 1, 12), (2, 1, 31), (2, 0, 23), (2, 0, 59), (2, 0, 59)]
    for size, low, high in ranges:
        part, digits = digits[:size], digits[size:]
        parts.append(int(part) if len(part) == size and low <= int(part) <= high else 1970 if size == 4 else low)
    year, month, day, *time = parts
    day = day if day <= monthrange(year, month)[1] else 1
    return "{:04}-{:02}-{:02}T{:02}:{:02}:{:02}Z".format(year, month, day, *time)


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC archive.

    Lines that are no header are skipped up to the next one, so that a wrong
    length costs one record and not the rest. A record whose content ends early
    is returned as far as it goes, with ``truncated`` set.
    """
    stream, fields, number = _opened(content), FIELDS[b"1"].split(), 0
    while line := _line(stream):
        first = line.startswith(b"filedesc://")
        values = line.rstrip(b"\r\n").rsplit(b" ", 1 if first else len(fields) - 1)
        if len(values) != (2 if first else len(fields)) or not values[-1].isdigit():
            continue
        size = int(values[-1])
        block = _taken(stream, size)
        if first:
            lines = block.split(b"\n")
            version = lines[0].split(b" ")[0]
            named = lines[1].split() if len(lines) > 1 else []
            fields = named if len(named) > 1 else FIELDS.get(version, FIELDS[b"1"]).split()
            values = (line.split() + [b""] * 3)[:4]
        url, ip, date, kind = (v.decode("utf-8", "replace") for v in values[:4])
        http, headers, payload = (b"", {}, block) if first else _http(block)
        number += 1
        yield {
            "record_id": f"urn:uuid:{uuid5(NAMESPACE_URL, f'{name}#{number}')}",
            "type": "warcinfo" if first else "response" if http else "resource",
            "url": url, "ip": ip, "date": timestamp(date), "content_type": kind, "http": http, "headers": list(headers.items()),
            "payload": payload, "payload_key": sha256(payload).digest(), "truncated": len(block) < size,
        }


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + len(row.get("payload") or b"")
        if size >= FLUSH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_(), "map<string,string>": pa.map_(pa.string(), pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split(" ") for field in ddl.split(", "))])


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC archives, plain or gzipped, of both versions.

    ``archives`` has ``path`` and ``content``, as Spark's ``binaryFile`` source
    returns them. A null or empty archive has no records. ``url`` stays as it
    is written, spaces included; ``date`` is a WARC timestamp.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for path, content in zip(*b.columns) for r in arc_records(path.as_py() or "", content.as_py() or b""))
        return _batches(rows, _arrow(ARC_RECORD))

    return archives.select("path", "content").mapInArrow(records, ARC_RECORD)


def _member(row: dict) -> bytes:
    """One WARC record as a gzip member."""
    original, payload, http = row["original"], row["payload"], row["http"]
    digest = b32encode(sha1(payload).digest()).decode()
    revisit = original is not None
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else row["type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": None if row["type"] == "warcinfo" else quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-IP-Address": row["ip"] if re.fullmatch(r"[0-9a-fA-F.:]*[1-9a-fA-F][0-9a-fA-F.:]*", row["ip"]) else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{b32encode(sha1(block).digest()).decode()}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<{original['record_id']}>" if revisit else None,
        "WARC-Truncated": "length" if row["truncated"] else None,
        "Content-Type": "application/http; msgtype=response" if http else row["content_type"] or "application/octet-stream",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"])) + packer.flush()


def convert(archives: DataFrame, folder: str, preferred: Column | None = None, least_bytes: int = 1000) -> str:
    """Write the records of ARC archives as WARC archives and return their path, a folder under ``folder``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest ``preferred`` value is a response, or else the latest; the
    others revisit it. ``preferred`` is an expression over the columns of
    :func:`read_arc`. Payloads are compared by SHA-256. A table without archives
    gives an empty folder.
    """
    records = read_arc(archives)
    rank = F.struct((F.col("date") if preferred is None else preferred).alias("preferred"), "record_id")
    found = records.where((F.octet_length("payload") >= least_bytes) & (F.col("type") != "warcinfo")).select("payload_key", rank.alias("rank"))
    repeated = found.groupBy("payload_key").agg(F.max("rank").alias("rank"), F.count("*").alias("n")).where("n > 1")
    originals = stored(repeated.select("payload_key", F.struct("rank.record_id").alias("original")), folder, "originals")
    revisits = (F.col("original.record_id") != F.col("record_id")) & (F.col("type") != "warcinfo")
    linked = records.join(originals, "payload_key", "left").withColumn("original", F.when(revisits, F.col("original"))).drop("payload_key", "headers")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                packed = [_member(row) for row in batch.slice(at, 100).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["value"])

    path = f"{folder}/warc"
    values = linked.mapInArrow(members, "value binary").select(F.col("value").cast("string"))
    separator = EMPTY_MEMBER.decode("latin-1")
    values.write.option("lineSep", separator).option("encoding", "ISO-8859-1").option("maxRecordsPerFile", FILE_RECORDS).text(path)
    return path


def warc_records(content: bytes, with_payload: bool = True) -> Iterator[dict]:
    """The records of one WARC archive, plain or gzipped; ``intact`` says whether the payload has the declared digest."""
    stream = _opened(content)
    while line := _line(stream):
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := _line(stream).strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        _, headers, payload = _http(_taken(stream, int(head.get("content-length", 0))))
        kind, declared = head.get("warc-type"), head.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = b32decode(declared).hex() if kind == "revisit" else sha1(payload).hexdigest()
        yield {
            "record_id": head.get("warc-record-id", "").strip("<>"), "type": kind, "url": head.get("warc-target-uri"), "date": head.get("warc-date"),
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None, "headers": list(headers.items()),
            "payload": payload if with_payload and kind != "revisit" else None, "payload_bytes": None if kind == "revisit" else len(payload),
            "payload_digest": digest, "intact": not declared or b32encode(b16decode(digest, casefold=True)).decode() == declared,
        }


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of the WARC archives in a folder. A revisit has no payload of its own, and no size."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for content in b.column(0) for r in warc_records(content.as_py(), with_payload))
        return _batches(rows, _arrow(WARC_RECORD))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, WARC_RECORD)


def with_originals(records: DataFrame) -> DataFrame:
    """``records`` with ``original``: for revisits, the record whose payload they share; revisits get its size.

    ``records`` is best a stored table, as it is read three times.
    """
    originals = records.where("type != 'revisit'").select(F.col("record_id").alias("refers_to"), F.struct(*(c for c in records.columns if c != "payload")).alias("original"))
    revisits = records.where("type = 'revisit'").join(originals, "refers_to", "left")
    size = F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes")
    others = records.where("type != 'revisit'").withColumn("original", F.lit(None).cast(originals.schema["original"].dataType))
    return others.unionByName(revisits.select(*(size if c == "payload_bytes" else c for c in records.columns), "original"))
