"""Notices of cases with a positive laboratory test, matched from two feeds as they arrive.

Case reports and laboratory messages are read as two streams by one query.
Either can come first, by more than a year, so there is no watermark and no
match window: what has arrived on each side is kept in stored tables (see
``feed.KeyedTable``), and a batch joins what is new on one side with the other
side's buckets. Each case has one first report and one first positive test, so
the batch that brings the second of them writes its only notice.

A batch that is replayed after a stop sees the same earlier batches and
overwrites what it wrote, so every notice stands in the output exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewatch.operators.cleaning import first_per_key
from casewatch.schema import CASE_REPORTS, LAB_RESULTS
from casewatch.sources.workspace import join
from casewatch.streaming.feed import FirstReportLog, KeyedTable, run_available

REPORT = StructType([CASE_REPORTS[c] for c in ("case_id", "disease_name", "jurisdiction_id", "received_at", "record_seq")])
TEST = StructType([LAB_RESULTS[c] for c in ("lab_id", "case_id", "test_type", "lab_name", "result", "received_at", "record_seq")])
NOTICE = "case_id string, disease_name string, jurisdiction_id string, lab_id string, test_type string, lab_name string, notified_at timestamp"


def _notices(reports: DataFrame, positives: DataFrame) -> DataFrame:
    tests = positives.select("case_id", "lab_id", "test_type", "lab_name", F.col("received_at").alias("_tested_at"))
    return reports.join(tests, "case_id").select(
        "case_id", "disease_name", "jurisdiction_id", "lab_id", "test_type", "lab_name",
        F.greatest("received_at", "_tested_at").alias("notified_at"),
    )


class NoticeMatch:
    """``foreachBatch`` function over rows that hold either a ``report`` or a ``test``."""

    def __init__(self, out_dir: str):
        self.reports = FirstReportLog(join(out_dir, "reports"), REPORT)
        self.tests = FirstReportLog(join(out_dir, "tests"), TEST, "lab_id")
        self.positives = KeyedTable(join(out_dir, "positives"), TEST)
        self.notices = KeyedTable(join(out_dir, "notices"), StructType.fromDDL(NOTICE))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        reports = self.reports.append(batch.where("report is not null").select("report.*"), batch_id)
        reports = reports.where("case_id is not null")
        tests = self.tests.append(batch.where("test is not null").select("test.*"), batch_id)
        positives = tests.where("result = 'Positive' and case_id is not null")
        positives = self.positives.insert(first_per_key(positives, "case_id"), batch_id, positives)
        # New on both sides, new reports of cases tested before, new tests of cases reported before.
        known = _notices(reports, positives.unionByName(self.positives.beside(reports, batch_id)))
        found = known.unionByName(_notices(self.reports.beside(positives, batch_id), positives))
        self.notices.insert(found, batch_id, reports.select("case_id").unionByName(positives.select("case_id")))


def stream_positive_case_notices(spark: SparkSession, cases: DataFrame, labs: DataFrame, out_dir: str) -> DataFrame:
    """One notice for each case whose report and a positive test have both arrived, over all that is available now.

    ``cases`` and ``labs`` are streams of the two feeds in arrival order. The
    first row of a key counts: later corrections and repeated deliveries change
    nothing. Rerunning with the same ``out_dir`` goes on after the last batch.
    """
    reports = cases.select(F.struct(*REPORT.fieldNames()).alias("report"), F.lit(None).cast(TEST).alias("test"))
    tests = labs.select(F.lit(None).cast(REPORT).alias("report"), F.struct(*TEST.fieldNames()).alias("test"))
    match = NoticeMatch(out_dir)
    run_available(reports.unionByName(tests).writeStream.foreachBatch(match), join(out_dir, "_checkpoint"))
    return match.notices.current(spark)
