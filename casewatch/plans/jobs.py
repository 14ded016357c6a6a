"""Jobs over a folder of feed tables: each takes ``(spark, data_dir)`` and
returns a lazy DataFrame built from the operators.

``data_dir`` holds ``case_reports``, ``lab_results``, ``contacts`` and
``jurisdictions`` as Parquet. Jobs that must persist a table write it under
the session's shared folder (``spark.checkpoint.dir``) and return the table
read back, which also cuts the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.dates import parse_date
from casewatch.operators import (
    approximate,
    chains,
    cleaning,
    courses,
    dashboards,
    enrich,
    history,
    laboratory,
    linkage,
    modeling,
    metrics,
    nowcast,
    outbreak,
    quality,
    release,
    reporting,
    reproduction,
    scan,
    statistics,
    tracing,
)
from casewatch.sources.csv_files import column_counts, read_csv, write_csv
from casewatch.sources.sinks import write_and_read, write_tables
from casewatch.sources.tables import load_tables, read_table
from casewatch.sources.workspace import job_dir, join, new_version, publish, stored


def _raw(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _cases(spark, data_dir) -> DataFrame:
    return cleaning.clean_cases(_raw(spark, data_dir, "case_reports"))


def _labs(spark, data_dir) -> DataFrame:
    return cleaning.clean_lab_results(_raw(spark, data_dir, "lab_results"))


def _contacts(spark, data_dir) -> DataFrame:
    return cleaning.clean_contacts(_raw(spark, data_dir, "contacts"))


def _jurisdictions(spark, data_dir) -> DataFrame:
    return _raw(spark, data_dir, "jurisdictions")


def _weekly(spark, data_dir) -> DataFrame:
    return metrics.weekly_case_counts(_cases(spark, data_dir))


# cleaning -----------------------------------------------------------------


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First report per case id, in feed order."""
    return cleaning.remove_duplicates(_raw(spark, data_dir, "case_reports"))


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed report, onset and close dates of every raw report, with the parse-error flag."""
    out = cleaning.standardize_dates(_raw(spark, data_dir, "case_reports"), cleaning.CASE_DATE_COLS)
    return out.select("record_seq", "case_id", "report_date", "onset_date", "close_date", "_date_parse_errors")


def standardize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and clinical Y/N/U codes repaired to U on every raw report."""
    out = cleaning.repair_codes(_raw(spark, data_dir, "case_reports"))
    return out.select("record_seq", "case_id", "sex", "hospitalized", "icu_admission", "died")


def derive_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing age groups filled from the age, on every raw report."""
    out = cleaning.derive_age_group(_raw(spark, data_dir, "case_reports"))
    return out.select("record_seq", "case_id", "age_years", "age_group")


def add_epi_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO epi week of each raw report's report date."""
    out = cleaning.add_epi_week(_raw(spark, data_dir, "case_reports"), "report_date")
    return out.select(
        "record_seq", "case_id", parse_date("report_date").alias("report_date"),
        "epi_year", "epi_week_num", "epi_week_label",
    )


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipe-joined quality flags of every raw report."""
    return cleaning.quality_flags(_raw(spark, data_dir, "case_reports")).select("record_seq", "case_id", "_dq_flags")


def clean_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cases(spark, data_dir)


def clean_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labs(spark, data_dir)


def clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _contacts(spark, data_dir)


def record_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.record_completeness(_cases(spark, data_dir))


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.elapsed_days(_cases(spark, data_dir), _labs(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.near_duplicates(cleaning.remove_duplicates(_raw(spark, data_dir, "case_reports")))


# enrichment ---------------------------------------------------------------


def enrich_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    out = enrich.enrich_jurisdiction(_cases(spark, data_dir), _jurisdictions(spark, data_dir))
    return out.select("case_id", "jurisdiction_id", *enrich.JURISDICTION_ATTRS)


def lab_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = _cases(spark, data_dir).select("case_id")
    return enrich.lab_rollup(cases, _labs(spark, data_dir))


def contact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = _cases(spark, data_dir).select("case_id")
    return enrich.contact_rollup(cases, _contacts(spark, data_dir))


def case_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    out = enrich.case_indicators(_cases(spark, data_dir))
    return out.select(
        "case_id", "hospitalized_binary", "died_binary", "confirmed_binary", "investigation_complete_binary",
        "report_year",
    )


def build_analytical_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytical dataset as a lazy plan (not written)."""
    return enrich.analytical_dataset(
        _cases(spark, data_dir), _labs(spark, data_dir), _contacts(spark, data_dir), _jurisdictions(spark, data_dir)
    )


def analytical_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytical dataset, write it as a Parquet table, return the table."""
    path = join(job_dir(spark, "analytical-dataset"), "surveillance_analytical")
    build_analytical_dataset(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# aggregates ----------------------------------------------------------------


def weekly_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weekly(spark, data_dir)


def weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weekly_change(_cases(spark, data_dir))


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weekly_summary(_cases(spark, data_dir))


def disease_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.disease_year_summary(_cases(spark, data_dir))


def demographic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.demographic_distribution(_cases(spark, data_dir))


def jurisdiction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.jurisdiction_summary(_cases(spark, data_dir), _jurisdictions(spark, data_dir))


def incidence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.incidence_ranking(_cases(spark, data_dir), _jurisdictions(spark, data_dir))


def investigation_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.investigation_timeliness(_cases(spark, data_dir))


def severity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.severity_tiers(_cases(spark, data_dir))


def source_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.source_distribution(_cases(spark, data_dir))


def completeness_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.completeness_status(_cases(spark, data_dir))


def jurisdiction_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.jurisdiction_completeness(cleaning.remove_duplicates(_raw(spark, data_dir, "case_reports")))


def completeness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.completeness_trend(_cases(spark, data_dir))


# contact tracing -------------------------------------------------------------


def contact_tracing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.contact_tracing_metrics(_contacts(spark, data_dir), _cases(spark, data_dir))


def tracing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.tracing_coverage(_cases(spark, data_dir), _contacts(spark, data_dir))


def secondary_attack_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.secondary_attack_rate(_cases(spark, data_dir), _contacts(spark, data_dir))


def exposure_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.exposure_settings(_contacts(spark, data_dir))


# outbreak detection ------------------------------------------------------------


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return outbreak.seasonal_baseline(_cases(spark, data_dir))


def outbreak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outbreak.outbreak_alerts(_cases(spark, data_dir))


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return outbreak.outbreak_clusters(_cases(spark, data_dir))


def rolling_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outbreak.rolling_alerts(_weekly(spark, data_dir))


# descriptive statistics -----------------------------------------------------------


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.frequency_table(_cases(spark, data_dir), "disease_name")


def frequency_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.frequency_with_missing(_cases(spark, data_dir))


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.crosstab(_cases(spark, data_dir), "disease_name", "hospitalized")


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.chi_square(_cases(spark, data_dir), "age_group", "sex")


def grouped_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.grouped_statistics(_cases(spark, data_dir), "completeness_score", "disease_name")


def close_time_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.close_time_statistics(_cases(spark, data_dir))


def observed_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.observed_missing_counts(_cases(spark, data_dir))


# report tables ------------------------------------------------------------------


def epidemic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.epidemic_curve(_weekly(spark, data_dir))


def incomplete_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.incomplete_fields(_cases(spark, data_dir))


def disease_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.disease_distribution(_cases(spark, data_dir))


def top_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.top_missing_fields(_cases(spark, data_dir))


def disease_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.disease_summary(_weekly(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_tables(spark, data_dir, ("case_reports", "lab_results", "contacts"))
    cleaned = {
        "case_reports": _cases(spark, data_dir),
        "lab_results": _labs(spark, data_dir),
        "contacts": _contacts(spark, data_dir),
    }
    analytical = build_analytical_dataset(spark, data_dir)
    return reporting.run_summary(raw, cleaned, analytical)


# validation --------------------------------------------------------------------


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missingness_report(load_tables(spark, data_dir, ("case_reports", "lab_results", "contacts")))


def key_field_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_field_missingness(_raw(spark, data_dir, "case_reports"))


def completeness_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.completeness_overview(_raw(spark, data_dir, "case_reports"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = _raw(spark, data_dir, "case_reports")
    repeated = stored(quality.duplicate_key_counts(cases, "case_id"), job_dir(spark, "duplicate-rows"), "repeated")
    return quality.duplicate_rows(cases, "case_id", repeated)


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_key_counts(_raw(spark, data_dir, "case_reports"), "case_id")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.orphan_rows(t["case_reports"], t["lab_results"], t["contacts"], t["jurisdictions"])


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_counts(_raw(spark, data_dir, "lab_results"), _raw(spark, data_dir, "case_reports"))


def invalid_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_code_counts(_raw(spark, data_dir, "case_reports"), _raw(spark, data_dir, "lab_results"))


def invalid_code_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_code_rows(_raw(spark, data_dir, "case_reports"))


def date_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_order_violations(_raw(spark, data_dir, "case_reports"), _raw(spark, data_dir, "lab_results"))


def date_order_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_order_flag(_raw(spark, data_dir, "case_reports"))


def conditional_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conditional_violations(_raw(spark, data_dir, "case_reports"))


def icu_without_hospitalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.icu_without_hospitalization(_raw(spark, data_dir, "case_reports"))


def validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every raw-data check; the detail rows of failed checks and the
    missingness and duplicate tables are written under the job's output folder."""
    t = load_tables(spark, data_dir)
    out = new_version(spark, "validation_suite", data_dir)
    counts = write_validation(spark, t, repeated_keys(spark, t), out, "validation_counts")
    publish(spark, out)
    return counts


def repeated_keys(spark: SparkSession, tables: dict) -> dict[str, DataFrame]:
    """The repeated keys of each feed with their number of rows, stored, for steps that each need them."""
    work = job_dir(spark, "repeated-keys")
    keys = {"case_reports": "case_id", "lab_results": "lab_id", "contacts": "contact_id"}
    return {name: stored(quality.duplicate_key_counts(tables[name], key), work, name) for name, key in keys.items()}


def write_validation(spark: SparkSession, tables: dict, repeated: dict[str, DataFrame], out: str, counts: str) -> DataFrame:
    """Write missingness, duplicate and every check's detail rows under ``out``, then
    the counts of all checks as table ``counts``; return the counts."""
    args = (tables["case_reports"], tables["lab_results"], tables["contacts"], tables["jurisdictions"])
    facts = {n: tables[n] for n in ("case_reports", "lab_results", "contacts")}
    details = quality.validation_details(*args, repeated)
    orphaned = stored(details.pop("orphan_rows"), join(out, "details"), "orphan_rows")
    outputs = {join(out, "missingness_report"): quality.missingness_report(facts).coalesce(1)}
    outputs |= {join(out, "details", name): df for name, df in details.items()}
    write_tables(outputs)
    return write_and_read(spark, quality.validation_suite(*args, repeated, orphaned), join(out, counts))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.constraint_audit(t["case_reports"], t["lab_results"], t["contacts"], t["jurisdictions"])


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_row_counts(load_tables(spark, data_dir))


# scorecard and approximate aggregates --------------------------------------------


def jurisdiction_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.jurisdiction_scorecard(
        _cases(spark, data_dir), _contacts(spark, data_dir), _jurisdictions(spark, data_dir)
    )


def approx_weekly_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_weekly_distinct_cases(_raw(spark, data_dir, "case_reports"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_duration_quantiles(_cases(spark, data_dir))


def linked_report_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.linked_report_clusters(_raw(spark, data_dir, "case_reports"), job_dir(spark, "linked-reports"))


# models ----------------------------------------------------------------------------


def hospitalization_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the hospitalization model on cleaned cases and score all of them."""
    cases = write_cleaned_cases(spark, data_dir)
    return modeling.hospitalization_risk(cases, _jurisdictions(spark, data_dir))


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(nowcast.arrivals(_cases(spark, data_dir)), job_dir(spark, "arrivals"), "arrivals")


def weekly_count_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each week's final count looked like at its end and in the three weeks after, next to what it became."""
    return nowcast.weekly_count_nowcast(_arrivals(spark, data_dir))


def weekly_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-week forecast per disease from the zero-filled weekly series, with reports still to come added."""
    series = outbreak.filled_weekly_series(_weekly(spark, data_dir))
    return modeling.weekly_count_forecast(nowcast.completed_series(series, _arrivals(spark, data_dir)))


def processed_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned tables and the analytical dataset as CSV; return what stands in each column, read back from the files."""
    out = new_version(spark, "processed_csv_export", data_dir)
    tables = {
        "cases_clean.csv": clean_cases(spark, data_dir),
        "lab_results_clean.csv": clean_lab_results(spark, data_dir),
        "contacts_clean.csv": clean_contacts(spark, data_dir),
        "surveillance_analytical.csv": analytical_dataset(spark, data_dir),
    }
    filled = []
    for name, table in tables.items():
        write_csv(table, join(out, name))
        filled.append(column_counts(read_csv(spark, join(out, name), table.schema), F.lit(name).alias("file_name")))
    result = stored(reduce(DataFrame.unionByName, filled), job_dir(spark, "processed-csv-export"), "columns")
    publish(spark, out)
    return result.select("file_name", "column_name", "position", "row_count", (F.col("row_count") - F.col("missing_count")).alias("filled_count"))


def time_to_close_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each disease's investigations still open after each number of days, open ones included."""
    return courses.time_to_close_survival(_cases(spark, data_dir))


def outbreak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each outbreak episode began and ended, and how large and severe it was."""
    return courses.outbreak_episodes(_cases(spark, data_dir))


def write_cleaned_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned cases written once under the shared folder and read back, for
    jobs that read them many times (model fitting iterates over them)."""
    path = join(job_dir(spark, "cleaned-cases"), "cases_clean")
    return write_and_read(spark, _cases(spark, data_dir), path)


def descriptive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics report over cleaned cases written once and read back."""
    return statistics.descriptive_report(write_cleaned_cases(spark, data_dir))


def reporting_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from report date to receipt per jurisdiction and disease, over first reports."""
    return metrics.reporting_delay_profile(cleaning.remove_duplicates(_raw(spark, data_dir, "case_reports")))


# laboratory, history, dashboards and chains ------------------------------------------


def lab_turnaround_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from collection to result per laboratory and test type."""
    return laboratory.lab_turnaround_by_lab(_labs(spark, data_dir))


def weekly_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positive tests per disease and ISO week of collection."""
    return laboratory.weekly_positivity(_labs(spark, data_dir), _cases(spark, data_dir))


def lab_case_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases on which the laboratory and case feeds disagree."""
    return laboratory.lab_case_reconciliation(_cases(spark, data_dir), _labs(spark, data_dir))


def case_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each case report, with its period of validity."""
    return history.case_version_history(_raw(spark, data_dir, "case_reports"))


def daily_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open investigations and monitored contacts per jurisdiction and day."""
    return dashboards.daily_workload(_cases(spark, data_dir), _contacts(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case totals by year, disease, region and age group with all subtotals."""
    return dashboards.dashboard_cube(_cases(spark, data_dir), _jurisdictions(spark, data_dir))


def transmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of infection between cases, followed through traced contacts."""
    links = _raw(spark, data_dir, "contact_case_links")
    folder = job_dir(spark, "transmission-chains")
    return chains.transmission_chains(_cases(spark, data_dir), _contacts(spark, data_dir), links, folder)


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people each case infects, per disease and week."""
    cases = _cases(spark, data_dir)
    links = chains.infection_links(cases, _contacts(spark, data_dir), _raw(spark, data_dir, "contact_case_links"))
    intervals = stored(reproduction.serial_intervals(cases, links), job_dir(spark, "reproduction-number"), "intervals")
    return reproduction.reproduction_number(cases, intervals)


def outbreak_space_time_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jurisdictions and regions with more cases of a disease in some weeks than chance explains."""
    counts = scan.space_time_counts(_cases(spark, data_dir), _jurisdictions(spark, data_dir))
    return scan.space_time_clusters(stored(counts, job_dir(spark, "space-time-clusters"), "counts"))


def public_use_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cases with as many details as keep every group of alike cases large enough."""
    out = new_version(spark, "public_use_release", data_dir)
    released = stored(release.public_use_release(_cases(spark, data_dir), job_dir(spark, "public-use-release")), out, "public_use_cases")
    publish(spark, out)
    return released
