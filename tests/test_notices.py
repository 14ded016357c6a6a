"""Notices of positive cases and the streams' stored tables, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest
import rows as R
from pyspark.sql import functions as F

from casewatch.schema import CASE_REPORTS
from casewatch.streaming import jobs, merge
from casewatch.streaming.feed import KeyedTable
from casewatch.streaming.notices import REPORT, TEST, NoticeMatch


def batch(spark, cases=(), labs=()):
    reports = R.cases(spark, list(cases)).select(F.struct(*REPORT.fieldNames()).alias("report"), F.lit(None).cast(TEST).alias("test"))
    tests = R.labs(spark, list(labs)).select(F.lit(None).cast(REPORT).alias("report"), F.struct(*TEST.fieldNames()).alias("test"))
    return reports.unionByName(tests)


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def case(case_id, seq, disease="Measles"):
    return {"case_id": case_id, "disease_name": disease, "jurisdiction_id": "QV", "record_seq": seq, "received_at": day(seq)}


def test(lab_id, case_id, seq, result="Positive"):
    return {"lab_id": lab_id, "case_id": case_id, "result": result, "record_seq": seq, "received_at": day(seq)}


test.__test__ = False
BATCHES = [
    {"cases": [case("A", 1), case("C", 2)], "labs": [test("L1", "B", 3), test("L2", "B", 4), test("L3", "A", 5, "Negative"), test(None, None, 6)]},
    {"labs": [test("L3", "A", 500, "Positive"), test("L4", "A", 501), test("L5", "A", 502)]},  # a re-sent result is not a new test
    {"cases": [case("B", 600), case("B", 601, "Mumps"), case("A", 602, "Mumps")], "labs": [test("L6", "D", 603), test("L7", "c", 604)]},
    {"cases": [case("B", 600), case("D", 605), case(None, 606)], "labs": [test("L1", "B", 3), test("L8", "C", 607, "POS")]},
]
EXPECTED = {("A", "Measles", "L4", day(501)), ("B", "Measles", "L1", day(600)), ("D", "Measles", "L6", day(605))}


@pytest.mark.parametrize("replayed", [False, True])
def test_one_notice_once_both_sides_have_arrived(spark, tmp_path, replayed):
    counts = []
    for number, rows in enumerate(BATCHES):
        match = NoticeMatch(str(tmp_path))  # as after a restart
        match(batch(spark, **rows), number)
        if replayed:  # stopped after writing, before the batch was committed
            match(batch(spark, **rows), number)
        counts.append(match.notices.current(spark).count())
    assert counts == [0, 1, 2, 3]
    assert {(r.case_id, r.disease_name, r.lab_id, r.notified_at) for r in match.notices.current(spark).collect()} == EXPECTED


def test_a_stop_between_the_tables_of_a_batch_loses_nothing(spark, tmp_path, monkeypatch):
    match = NoticeMatch(str(tmp_path))
    match(batch(spark, **BATCHES[0]), 0)
    match(batch(spark, **BATCHES[1]), 1)
    monkeypatch.setattr(match.positives, "insert", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        match(batch(spark, **BATCHES[2]), 2)
    for number in (2, 3):
        match = NoticeMatch(str(tmp_path))
        match(batch(spark, **BATCHES[number]), number)
    assert {(r.case_id, r.disease_name, r.lab_id, r.notified_at) for r in match.notices.current(spark).collect()} == EXPECTED


def test_a_batch_reads_only_the_buckets_of_its_keys(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), spark.range(0).schema, "id", buckets=8)
    assert table.insert(spark.range(1000), 0).count() == 1000
    assert table.insert(spark.range(990, 1010), 1).count() == 10
    one = table.beside(spark.range(5, 6), 2)
    plan = one._jdf.queryExecution().toString()
    bucket = spark.range(5, 6).select(F.pmod(F.hash("id"), F.lit(8))).first()[0]
    assert re.search(rf"PartitionFilters: \[[^\]]*\(_bucket#\d+ (=|IN) \(?{bucket}\)", plan)
    assert one.where("id = 5").count() == 1


@pytest.mark.parametrize("rows", [[], [{"case_id": "A", "report_date": "never"}]])
def test_streams_without_countable_reports_give_empty_tables(spark, tmp_path, rows):
    R.cases(spark, rows).write.parquet(str(tmp_path / "feed"))
    feed = spark.readStream.schema(CASE_REPORTS).parquet(str(tmp_path / "feed"))
    weekly = jobs.stream_weekly_case_counts(spark, feed, str(tmp_path / "weekly"))
    assert weekly.columns == ["disease_name", "epi_year", "epi_week_num", "case_count", "hospitalized_count", "death_count"]
    assert weekly.count() == 0
    assert jobs.stream_jurisdiction_completeness(spark, feed, str(tmp_path / "completeness")).count() == len(rows)
    assert merge.merge_case_feed(spark, feed, str(tmp_path / "merge")).count() == len(rows)
