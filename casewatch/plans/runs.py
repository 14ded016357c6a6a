"""Multi-output jobs: the end-to-end surveillance run, the distributed case
summary job and the constrained load.

Each job writes its tables under an output folder (overwrite, so a rerun
replaces them) and reads written tables back for the next step, so every
stage reads files rather than recomputing a long lineage, and a lost
executor costs only the tasks of the running stage. Checks that fail are
reported in tables and logged; they never stop the run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.operators import cleaning, enrich, loading, metrics, quality, reporting, tracing
from casewatch.plans.jobs import repeated_keys, write_validation
from casewatch.schema import CASE_REPORTS
from casewatch.sources.sinks import export_summary, write_and_read, write_table, write_tables
from casewatch.sources.tables import load_tables, table_path
from casewatch.sources.workspace import join, new_version, publish

log = logging.getLogger(__name__)


def surveillance_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load, validate, clean, build the analytical dataset, write processed
    tables and summaries; return the one-row run summary."""
    out = out or new_version(spark, "surveillance_run", data_dir)
    raw = load_tables(spark, data_dir)
    facts = {n: raw[n] for n in ("case_reports", "lab_results", "contacts")}

    # validation of the raw feeds: counts, missingness and the detail rows
    repeated = repeated_keys(spark, raw)
    checks = write_validation(spark, raw, repeated, join(out, "validation"), "validation_suite")
    failed = checks.where(F.col("violations") > 0).count()
    log.info("validation: %d checks with violations (reported, not fatal)", failed)

    # cleaned tables, written once and read back by every later step
    cases = write_and_read(
        spark, cleaning.clean_cases(raw["case_reports"], repeated["case_reports"]), join(out, "processed", "cases_clean")
    )
    labs = write_and_read(
        spark, cleaning.clean_lab_results(raw["lab_results"], repeated["lab_results"]),
        join(out, "processed", "lab_results_clean"),
    )
    contacts = write_and_read(
        spark, cleaning.clean_contacts(raw["contacts"], repeated["contacts"]), join(out, "processed", "contacts_clean")
    )
    analytical = write_and_read(
        spark,
        enrich.analytical_dataset(cases, labs, contacts, raw["jurisdictions"]),
        join(out, "processed", "surveillance_analytical"),
    )

    weekly = write_and_read(spark, metrics.weekly_case_counts(cases), join(out, "summaries", "weekly_case_counts"))
    write_tables(
        {
            join(out, "summaries", "jurisdiction_summary"): metrics.jurisdiction_summary(cases, raw["jurisdictions"]),
            join(out, "summaries", "contact_tracing_metrics"): tracing.contact_tracing_metrics(contacts, cases),
            join(out, "reports", "epidemic_curve"): reporting.epidemic_curve(weekly),
            join(out, "reports", "top_missing_fields"): reporting.top_missing_fields(cases),
            join(out, "reports", "disease_summary"): reporting.disease_summary(weekly),
            join(out, "validation", "missingness_cleaned_cases"): quality.column_missingness(cases, "cases").coalesce(1),
        }
    )

    cleaned = {"case_reports": cases, "lab_results": labs, "contacts": contacts}
    summary = reporting.run_summary(facts, cleaned, analytical)
    result = write_and_read(spark, summary, join(out, "run_summary"))
    publish(spark, out)
    return result


def case_summary_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed read, key-field completeness, deduplication, date checks, weekly
    summary and per-jurisdiction completeness (both written as single files).

    Returns the jurisdiction completeness, lowest mean score first.
    """
    out = out or new_version(spark, "case_summary_job", data_dir)
    raw = spark.read.schema(CASE_REPORTS).parquet(table_path(data_dir, "case_reports"))

    key_fields = write_and_read(spark, quality.key_field_missingness(raw), join(out, "key_field_missingness"))
    for row in key_fields.where("warning").collect():
        log.warning("key field %s is %.1f%% missing", row["field"], row["pct_missing"])

    first = write_and_read(spark, cleaning.remove_duplicates(raw), join(out, "first_reports"))
    flags = quality.flag_date_order(first).agg(F.sum("_date_logic_error").alias("date_logic_errors"))
    write_table(flags, join(out, "date_logic_errors"))

    cases = cleaning.tidy_case_rows(first)
    export_summary(metrics.weekly_summary(cases), join(out, "weekly_summary_csv"), ["epi_year", "epi_week", "disease_name"])
    result = metrics.jurisdiction_completeness(first).orderBy(
        F.asc_nulls_first("avg_completeness_score"), F.asc_nulls_first("jurisdiction_id")
    )
    export_summary(result, join(out, "jurisdiction_completeness_csv"), ["avg_completeness_score", "jurisdiction_id"])
    publish(spark, out)
    return result


def constrained_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the feeds into constrained tables, quarantining rejected rows.

    Cases load first; lab results and contacts are checked against the
    loaded cases. Returns rows in, loaded and rejected per table.
    """
    out = out or new_version(spark, "constrained_load", data_dir)
    raw = load_tables(spark, data_dir)
    summaries = []
    loaded_cases = None
    for table, key in (("case_reports", "case_id"), ("lab_results", "lab_id"), ("contacts", "contact_id")):
        parents = loaded_cases.select("case_id") if table != "case_reports" else None
        # the rules are applied once; both outputs read the written result
        classified = write_and_read(spark, loading.classify(raw[table], table, key, parents), join(out, "classified", table))
        loaded, rejected = loading.split_classified(classified, key)
        write_tables({join(out, "loaded", table): loaded, join(out, "quarantine", table): rejected})
        loaded = spark.read.parquet(join(out, "loaded", table))
        if table == "case_reports":
            loaded_cases = loaded
        summaries.append(loading.load_counts(table, raw[table], loaded))
    jur = write_and_read(spark, raw["jurisdictions"], join(out, "loaded", "jurisdictions"))
    summaries.append(loading.load_counts("jurisdictions", raw["jurisdictions"], jur))
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    result = write_and_read(spark, result, join(out, "load_summary"))
    publish(spark, out)
    return result
