"""Report tables: the data behind the epidemic curve, completeness charts,
disease tables and the run summary, without any rendering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.operators.quality import column_missingness

TOP_DISEASES = 5
TOP_FIELDS = 10
COMPLETENESS_TARGET = 95.0


def epidemic_curve(weekly: DataFrame, diseases: Sequence[str] | None = None, top: int = TOP_DISEASES) -> DataFrame:
    """Weekly series of the ``top`` diseases with most cases (ties by name).

    The ranking is a sort-limit over per-disease totals; the kept names (at
    most ``top`` rows, a fixed bound) are broadcast into a semi join.
    """
    if diseases is not None:
        weekly = weekly.where(F.col("disease_name").isin(list(diseases)))
    totals = weekly.groupBy("disease_name").agg(F.sum("case_count").alias("_total"))
    kept = totals.orderBy(F.desc("_total"), F.asc("disease_name")).limit(top).select("disease_name")
    return weekly.join(F.broadcast(kept), "disease_name", "left_semi").select(
        "disease_name", "epi_year", "epi_week_num", "epi_week_label", "case_count"
    )


def incomplete_fields(cases: DataFrame) -> DataFrame:
    """Fields with any missing values (rounded share above 0) and their completeness."""
    return column_missingness(cases, "cases").where(F.col("pct_missing") > 0).select("field", "completeness_pct")


def top_missing_fields(cases: DataFrame, top: int = TOP_FIELDS, target: float = COMPLETENESS_TARGET) -> DataFrame:
    """The ``top`` fields with most missing values, flagged below the completeness target."""
    report = column_missingness(cases, "cases")
    return (
        report.orderBy(F.desc_nulls_last("pct_missing"), F.asc("field"))
        .limit(top)
        .select("field", "total_records", "missing_count", "completeness_pct",
                F.coalesce(F.col("completeness_pct") < target, F.lit(False)).alias("below_target"))
    )


def disease_distribution(cases: DataFrame) -> DataFrame:
    """Cases per non-null disease name, undated cases included, smallest first."""
    return (
        cases.where(F.col("disease_name").isNotNull())
        .groupBy("disease_name")
        .agg(F.count("*").alias("case_count"))
        .orderBy("case_count", "disease_name")
    )


def disease_summary(weekly: DataFrame) -> DataFrame:
    """Totals of the weekly series per disease, largest first."""
    return (
        weekly.groupBy("disease_name")
        .agg(
            F.sum("case_count").alias("total_cases"),
            F.sum("hospitalized_count").alias("hospitalizations"),
            F.sum("death_count").alias("deaths"),
        )
        .orderBy(F.desc("total_cases"), "disease_name")
    )


RUN_COUNTS = (
    "raw_cases", "cleaned_cases", "raw_lab_results", "cleaned_lab_results", "raw_contacts",
    "cleaned_contacts", "analytical_rows", "analytical_columns", "distinct_weeks", "distinct_diseases",
    "distinct_jurisdictions",
)


def run_summary(
    raw: Mapping[str, DataFrame], cleaned: Mapping[str, DataFrame], analytical: DataFrame
) -> DataFrame:
    """One row of run counts.

    Each count is a one-row aggregate tagged with its name; the union is
    folded into one row by a conditional aggregate (no cross join).
    """
    cases = cleaned["case_reports"]
    parts = [
        raw["case_reports"].agg(F.count("*").alias("v")).select(F.lit("raw_cases").alias("k"), "v"),
        raw["lab_results"].agg(F.count("*").alias("v")).select(F.lit("raw_lab_results").alias("k"), "v"),
        raw["contacts"].agg(F.count("*").alias("v")).select(F.lit("raw_contacts").alias("k"), "v"),
        cases.agg(F.count("*").alias("v")).select(F.lit("cleaned_cases").alias("k"), "v"),
        cleaned["lab_results"].agg(F.count("*").alias("v")).select(F.lit("cleaned_lab_results").alias("k"), "v"),
        cleaned["contacts"].agg(F.count("*").alias("v")).select(F.lit("cleaned_contacts").alias("k"), "v"),
        analytical.agg(F.count("*").alias("v")).select(F.lit("analytical_rows").alias("k"), "v"),
        cases.agg(
            F.count_distinct("epi_week_label").alias("distinct_weeks"),
            F.count_distinct("disease_name").alias("distinct_diseases"),
            F.count_distinct("jurisdiction_id").alias("distinct_jurisdictions"),
        ).unpivot([], ["distinct_weeks", "distinct_diseases", "distinct_jurisdictions"], "k", "v"),
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    n_cols = len(analytical.columns)
    row = long.agg(*[F.max(F.when(F.col("k") == k, F.col("v"))).alias(k) for k in RUN_COUNTS if k != "analytical_columns"])
    return row.select(
        *[
            (F.lit(n_cols).cast("int") if k == "analytical_columns" else F.col(k).cast("bigint")).alias(k)
            for k in RUN_COUNTS
        ]
    )
