"""The store of first reports that streaming jobs write, on rows made up for the tests."""

from __future__ import annotations

import rows as R

from casewatch.operators.cleaning import first_per_key
from casewatch.schema import CASE_REPORTS
from casewatch.streaming import jobs
from casewatch.streaming.feed import FirstReportLog


def test_empty_first_batch_then_new_and_replayed_reports(spark, tmp_path):
    log = FirstReportLog(str(tmp_path / "first"))
    assert log.append(R.cases(spark, []), 0).count() == 0
    assert log.current(spark).count() == 0
    batch = R.cases(spark, [{"case_id": "A"}, {"case_id": "A"}, {"case_id": None}])
    for _ in range(2):  # a replay writes the same rows again
        assert sorted(r.record_seq for r in log.append(batch, 1).collect()) == [1, 3]
    assert log.append(batch, 2).count() == 0
    assert log.current(spark).count() == 2


def test_a_batch_moves_once_to_find_its_new_keys(spark, tmp_path):
    log = FirstReportLog(str(tmp_path / "first"))
    log.append(R.cases(spark, [{"case_id": "A"}, {"case_id": None}]), 0)
    batch = R.cases(spark, [{"case_id": "A"}, {"case_id": "B"}, {"case_id": "B"}, {"case_id": None}])
    new = log.unseen(first_per_key(batch, "case_id"), 1, batch)
    plan = new._jdf.queryExecution().sparkPlan().toString(), new._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan[0]
    assert plan[1].count("Exchange hashpartitioning") == 2  # the batch and the stored keys
    assert [(r.case_id, r.record_seq) for r in new.collect()] == [("B", 2)]


def test_completeness_keeps_only_what_it_counts(spark, tmp_path):
    R.cases(spark, [{"case_id": "A", "jurisdiction_id": "QV", "completeness_score": 50.0}]).write.parquet(str(tmp_path / "feed"))
    feed = spark.readStream.schema(CASE_REPORTS).parquet(str(tmp_path / "feed"))
    result = jobs.stream_jurisdiction_completeness(spark, feed, str(tmp_path / "out"))
    assert [tuple(r) for r in result.collect()] == [("QV", 1, 50.0, 1, 1)]
    stored = set(spark.read.parquet(str(tmp_path / "out" / "first_reports")).columns)
    assert stored == {"case_id", "report_date", "onset_date", "jurisdiction_id", "completeness_score", "record_seq", "_batch", "_bucket"}
