"""Legacy archives through conversion and back, over made-up records."""

from __future__ import annotations

import glob
import gzip
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from casewatch.llm import archives
from casewatch.sources.workspace import job_dir, stored

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Number: %d\r\n\r\n"
LONG = b"<p>caf\xc3\xa9 WARC/1.1\r\n\r\nhttp://x 1.2.3.4 20240101000000 text/html 5\n" * 30


def archive(version, records, named=True):
    """An ARC archive of (url, date, content); its content is made up for the tests."""
    fields = archives.FIELDS[b"%d" % version] if named else b""
    about = b"%d 0 tests\n%s\n\n" % (version, fields)
    more = b"" if version == 1 else b" 200 - - 0 a.arc"
    head = b"filedesc://a.arc 0.0.0.0 20240101 text/plain" + more
    return b"".join([b"%s %d\n%s" % (head, len(about), about), *(b"%s 1.2.3.4 %s text/html%s %d\n%s\n" % (u, d, more, len(c), c) for u, d, c in records)])


RECORDS = [
    (b"http://a.org/1", b"20240102030405", HTTP % 1 + LONG),
    (b"http://a.org/with space", b"20240230", HTTP % 2 + LONG),
    (b"http://a.org/3", b"never", HTTP % 3),
    (b"dns:a.org", b"20240102030405", b"a.org. 1 IN A 1.2.3.4"),
    (b"http://a.org/5", b"20240102030406", HTTP % 5 + b"short"),
    (b"http://a.org/6", b"20240102030406", HTTP % 6 + b"short"),
]


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize("named", [False, True])
def test_content_is_cut_out_by_declared_length(version, packed, named):
    content = archive(version, RECORDS, named)
    rows = list(archives.arc_records("a", gzip.compress(content) if packed else content))
    assert [r["type"] for r in rows] == ["warcinfo", "response", "response", "response", "resource", "response", "response"]
    assert [r["http"] + r["payload"] for r in rows[1:]] == [c for _, _, c in RECORDS]
    assert [r["url"] for r in rows[1:]] == [u.decode() for u, _, _ in RECORDS]
    assert [r["date"] for r in rows[1:4]] == ["2024-01-02T03:04:05Z", "2024-02-01T00:00:00Z", "1970-01-01T00:00:00Z"]


def test_damage_costs_one_record():
    whole = archive(1, RECORDS)
    wrong = whole.replace(b"text/html %d\n" % len(RECORDS[2][2]), b"text/html 3\n")
    assert [r["headers"][-1][1] for r in archives.arc_records("a", wrong) if r["headers"]] == ["1", "2", "5", "6"]
    *_, last = archives.arc_records("a", whole[:-3])
    assert last["truncated"] and last["payload"] == b"sho"
    assert len(list(archives.arc_records("a", gzip.compress(whole)[:-300]))) < 7
    assert list(archives.arc_records("a", b"")) == list(archives.arc_records("a", b"no archive\n")) == []


def test_records_come_back_from_the_written_archives(spark):
    rows = [("a", archive(1, RECORDS)), ("b", gzip.compress(archive(2, RECORDS[:1]))), ("c", None), (None, b"")]
    table = spark.createDataFrame(rows, "path string, content binary").withColumn("type", F.lit(1)).repartition(3)
    folder = job_dir(spark, "test")
    path = archives.convert(table, folder, preferred=F.col("headers")["x-number"].cast("int"))
    found = archives.with_originals(stored(archives.read_warc(spark, path), folder, "records")).where("type != 'warcinfo'").collect()
    assert len(found) == 7 and all(r.intact for r in found)
    revisits = [r for r in found if r.type == "revisit"]
    assert [r.headers["x-number"] for r in revisits] == ["1", "1"]
    assert {(r.original.headers["x-number"], r.payload_bytes, r.payload_digest, r.payload) for r in revisits} == {("2", len(LONG), sha1(LONG).hexdigest(), None)}
    assert {bytes(r.payload) for r in found if r.type != "revisit"} == {LONG, b"", b"short", b"a.org. 1 IN A 1.2.3.4"}
    assert {r.url for r in found} >= {"http://a.org/with%20space", "dns:a.org"}

    written = b"".join(gzip.open(f).read() for f in glob.glob(f"{path.removeprefix('file:')}/part-*"))  # any gzip reader can read them
    assert written.count(b"WARC/1.1\r\nWARC-Type:") == 9


def test_no_archives(spark):
    path = archives.convert(spark.createDataFrame([], "path string, content binary"), job_dir(spark, "test"))
    assert archives.with_originals(archives.read_warc(spark, path)).count() == 0
