"""Streaming jobs over the case feed.

Each job takes a streaming DataFrame of case reports (arriving in
``received_at`` order), processes everything available with a checkpoint
under ``out_dir``, and returns the resulting table. Rerunning with the same
``out_dir`` resumes after the last committed micro-batch; a batch that was
running at a stop is replayed and overwrites its own partitions, so nothing
is lost or counted twice.

No watermark is set: reports can arrive more than a year after their report
date and none may be dropped. Late reports add to the counts of the weeks
they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewatch.operators.cleaning import tidy_case_rows
from casewatch.schema import CASE_REPORTS
from casewatch.sources.workspace import join
from casewatch.streaming.feed import DeltaLog, FirstReportLog, run_available

WEEK_KEYS = ("disease_name", "epi_year", "epi_week_num")
WEEK_MEASURES = ("case_count", "hospitalized_count", "death_count")
#: What the completeness of a first report is counted from.
COUNTED_REPORT = StructType(
    [CASE_REPORTS[c] for c in ("case_id", "report_date", "onset_date", "jurisdiction_id", "completeness_score", "record_seq")]
)
JURISDICTION_MEASURES = ("total_records", "_score_sum", "_score_n", "missing_report_date", "missing_onset_date")


def stream_case_dedup(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Store each case's first report once; return the stored first reports."""
    first = FirstReportLog(join(out_dir, "first_reports"))
    run_available(feed.writeStream.foreachBatch(first.append), join(out_dir, "_checkpoint"))
    return first.current(spark)


def weekly_deltas(first_reports: DataFrame) -> DataFrame:
    """Counts of new first reports per disease and ISO week (valid date, known disease)."""
    cases = tidy_case_rows(first_reports)
    return (
        cases.where(F.col("report_date").isNotNull() & F.col("disease_name").isNotNull())
        .groupBy(*WEEK_KEYS)
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(F.col("hospitalized") == "Y").alias("hospitalized_count"),
            F.count_if(F.col("died") == "Y").alias("death_count"),
        )
    )


def stream_weekly_case_counts(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Weekly case, hospitalization and death counts per disease over first reports."""
    first = FirstReportLog(join(out_dir, "first_reports"))
    deltas = DeltaLog(join(out_dir, "weekly_deltas"), WEEK_KEYS, WEEK_MEASURES)

    def process(batch: DataFrame, batch_id: int) -> None:
        deltas.append(weekly_deltas(first.append(batch, batch_id)), batch_id)

    run_available(feed.writeStream.foreachBatch(process), join(out_dir, "_checkpoint"))
    return deltas.current(weekly_deltas(spark.createDataFrame([], CASE_REPORTS))).select(*WEEK_KEYS, *WEEK_MEASURES)


def completeness_deltas(first_reports: DataFrame) -> DataFrame:
    """Additive completeness measures of new first reports per jurisdiction."""
    return first_reports.groupBy("jurisdiction_id").agg(
        F.count("case_id").alias("total_records"),
        F.sum("completeness_score").alias("_score_sum"),
        F.count("completeness_score").alias("_score_n"),
        F.count_if(F.col("report_date").isNull()).alias("missing_report_date"),
        F.count_if(F.col("onset_date").isNull()).alias("missing_onset_date"),
    )


def stream_jurisdiction_completeness(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Per-jurisdiction completeness of first reports, kept current as the feed arrives."""
    first = FirstReportLog(join(out_dir, "first_reports"), COUNTED_REPORT)
    deltas = DeltaLog(join(out_dir, "completeness_deltas"), ["jurisdiction_id"], JURISDICTION_MEASURES)

    def process(batch: DataFrame, batch_id: int) -> None:
        deltas.append(completeness_deltas(first.append(batch, batch_id)), batch_id)

    run_available(feed.select(*COUNTED_REPORT.fieldNames()).writeStream.foreachBatch(process), join(out_dir, "_checkpoint"))
    return deltas.current(completeness_deltas(spark.createDataFrame([], CASE_REPORTS))).select(
        "jurisdiction_id", "total_records",
        F.round(F.try_divide(F.col("_score_sum"), F.col("_score_n")), 1).alias("avg_completeness_score"),
        "missing_report_date", "missing_onset_date",
    )
