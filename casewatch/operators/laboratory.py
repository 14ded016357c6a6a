"""Laboratory measures: turnaround per laboratory, weekly positivity, and the
work list of cases on which the laboratory and case feeds disagree.

Tests are counted per case before they meet the cases, so a case with very
many tests reaches the join as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.dates import iso_week, iso_week_year
from casewatch.functions.rates import pct
from casewatch.operators.statistics import quantile_between

NO_CASE_REPORT = "NO_CASE_REPORT"
NOT_CONFIRMED = "NOT_CONFIRMED"
NO_POSITIVE_TEST = "NO_POSITIVE_TEST"


def lab_turnaround_by_lab(labs: DataFrame) -> DataFrame:
    """Tests and days from collection to result per laboratory and test type.

    Negative durations are kept; a group without durations has null quantiles.
    """
    return labs.groupBy("lab_name", "test_type").agg(
        F.count("*").alias("tests"),
        F.count("days_to_result").alias("timed_tests"),
        quantile_between("days_to_result", 0.5).alias("median_days"),
        quantile_between("days_to_result", 0.9).alias("p90_days"),
    )


def _test_counts() -> list[F.Column]:
    return [F.count("*").alias("tests"), F.count_if(F.col("result") == "Positive").alias("positive_tests")]


def weekly_positivity(labs: DataFrame, cases: DataFrame) -> DataFrame:
    """Share of positive tests per disease of the tested case and ISO week of collection."""
    per_case = (
        labs.where(F.col("case_id").isNotNull() & F.col("collection_date").isNotNull())
        .groupBy("case_id", iso_week_year("collection_date").alias("epi_year"), iso_week("collection_date").alias("epi_week_num"))
        .agg(*_test_counts())
    )
    diseases = cases.where(F.col("disease_name").isNotNull()).select("case_id", "disease_name")
    return (
        per_case.join(diseases, "case_id")
        .groupBy("disease_name", "epi_year", "epi_week_num")
        .agg(F.sum("tests").alias("tests"), F.sum("positive_tests").alias("positive_tests"))
        .withColumn("positivity_pct", pct("positive_tests", "tests"))
    )


def lab_case_reconciliation(cases: DataFrame, labs: DataFrame) -> DataFrame:
    """One row per case id on which the feeds disagree, with the reason.

    A positive test without a case report, a case with a positive test that is
    not confirmed, or a confirmed case without a positive test.
    """
    tests = (
        labs.where(F.col("case_id").isNotNull())
        .groupBy("case_id")
        .agg(*_test_counts(), F.max("result_date").alias("last_result_date"))
    )
    reports = cases.where(F.col("case_id").isNotNull()).select("case_id", "case_status", F.lit(True).alias("_reported"))
    positive = F.coalesce("positive_tests", F.lit(0)) > 0
    confirmed = F.col("case_status").eqNullSafe("Confirmed")
    finding = (
        F.when(positive & F.col("_reported").isNull(), NO_CASE_REPORT)
        .when(positive & ~confirmed, NOT_CONFIRMED)
        .when(~positive & confirmed, NO_POSITIVE_TEST)
    )
    zero = F.lit(0).cast("bigint")
    return (
        reports.join(tests, "case_id", "full")
        .withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
        .select(
            "case_id", "finding", "case_status",
            F.coalesce("tests", zero).alias("tests"),
            F.coalesce("positive_tests", zero).alias("positive_tests"),
            "last_result_date",
        )
    )
