"""Reference SQL of each job, keyed by job name."""

from casewatch.operators import (
    chains_sql,
    cleaning_sql,
    courses_sql,
    dashboards_sql,
    enrich_sql,
    history_sql,
    laboratory_sql,
    loading_sql,
    outbreak_sql,
    quality_sql,
    reporting_sql,
    reproduction_sql,
    statistics_sql,
    tracing_sql,
)

REFERENCE_SQL = {
    "remove_duplicates": cleaning_sql.REMOVE_DUPLICATES_SQL,
    "standardize_dates": cleaning_sql.STANDARDIZE_DATES_SQL,
    "standardize_codes": cleaning_sql.STANDARDIZE_CODES_SQL,
    "derive_age_group": cleaning_sql.DERIVE_AGE_GROUP_SQL,
    "add_epi_week": cleaning_sql.ADD_EPI_WEEK_SQL,
    "quality_flags": cleaning_sql.QUALITY_FLAGS_SQL,
    "clean_cases": cleaning_sql.CLEAN_CASES_SQL,
    "clean_lab_results": cleaning_sql.CLEAN_LAB_RESULTS_SQL,
    "clean_contacts": cleaning_sql.CLEAN_CONTACTS_SQL,
    "record_completeness": cleaning_sql.RECORD_COMPLETENESS_SQL,
    "elapsed_days": cleaning_sql.ELAPSED_DAYS_SQL,
    "near_duplicates": cleaning_sql.NEAR_DUPLICATES_SQL,
    "enrich_jurisdiction": enrich_sql.ENRICH_JURISDICTION_SQL,
    "lab_rollup": enrich_sql.LAB_ROLLUP_SQL,
    "contact_rollup": enrich_sql.CONTACT_ROLLUP_SQL,
    "case_indicators": enrich_sql.CASE_INDICATORS_SQL,
    "analytical_dataset": enrich_sql.ANALYTICAL_DATASET_SQL,
    "contact_tracing_metrics": tracing_sql.CONTACT_TRACING_METRICS_SQL,
    "tracing_coverage": tracing_sql.TRACING_COVERAGE_SQL,
    "secondary_attack_rate": tracing_sql.SECONDARY_ATTACK_RATE_SQL,
    "exposure_settings": tracing_sql.EXPOSURE_SETTINGS_SQL,
    "seasonal_baseline": outbreak_sql.SEASONAL_BASELINE_SQL,
    "outbreak_alerts": outbreak_sql.OUTBREAK_ALERTS_SQL,
    "outbreak_clusters": outbreak_sql.OUTBREAK_CLUSTERS_SQL,
    "rolling_alerts": outbreak_sql.ROLLING_ALERTS_SQL,
    "time_to_close_survival": courses_sql.TIME_TO_CLOSE_SURVIVAL_SQL,
    "reproduction_number": reproduction_sql.REPRODUCTION_NUMBER_SQL,
    "outbreak_episodes": courses_sql.OUTBREAK_EPISODES_SQL,
    "frequency_table": statistics_sql.FREQUENCY_TABLE_SQL,
    "frequency_with_missing": statistics_sql.FREQUENCY_WITH_MISSING_SQL,
    "crosstab": statistics_sql.CROSSTAB_SQL,
    "grouped_statistics": statistics_sql.GROUPED_STATISTICS_SQL,
    "close_time_statistics": statistics_sql.CLOSE_TIME_STATISTICS_SQL,
    "observed_missing_counts": statistics_sql.OBSERVED_MISSING_COUNTS_SQL,
    "epidemic_curve": reporting_sql.EPIDEMIC_CURVE_SQL,
    "incomplete_fields": reporting_sql.INCOMPLETE_FIELDS_SQL,
    "disease_distribution": reporting_sql.DISEASE_DISTRIBUTION_SQL,
    "top_missing_fields": reporting_sql.TOP_MISSING_FIELDS_SQL,
    "disease_summary": reporting_sql.DISEASE_SUMMARY_SQL,
    "run_summary": reporting_sql.RUN_SUMMARY_SQL,
    "missingness_report": quality_sql.MISSINGNESS_REPORT_SQL,
    "key_field_missingness": quality_sql.KEY_FIELD_MISSINGNESS_SQL,
    "completeness_overview": quality_sql.COMPLETENESS_OVERVIEW_SQL,
    "duplicate_rows": quality_sql.DUPLICATE_ROWS_SQL,
    "duplicate_key_counts": quality_sql.DUPLICATE_KEY_COUNTS_SQL,
    "orphan_rows": quality_sql.ORPHAN_ROWS_SQL,
    "orphan_counts": quality_sql.ORPHAN_COUNTS_SQL,
    "invalid_code_counts": quality_sql.INVALID_CODE_COUNTS_SQL,
    "invalid_code_rows": quality_sql.INVALID_CODE_ROWS_SQL,
    "date_order_violations": quality_sql.DATE_ORDER_VIOLATIONS_SQL,
    "date_order_flag": quality_sql.DATE_ORDER_FLAG_SQL,
    "conditional_violations": quality_sql.CONDITIONAL_VIOLATIONS_SQL,
    "icu_without_hospitalization": quality_sql.ICU_WITHOUT_HOSPITALIZATION_SQL,
    "validation_suite": quality_sql.VALIDATION_SUITE_SQL,
    "constraint_audit": quality_sql.CONSTRAINT_AUDIT_SQL,
    "table_row_counts": quality_sql.TABLE_ROW_COUNTS_SQL,
    "lab_turnaround_by_lab": laboratory_sql.LAB_TURNAROUND_BY_LAB_SQL,
    "weekly_positivity": laboratory_sql.WEEKLY_POSITIVITY_SQL,
    "lab_case_reconciliation": laboratory_sql.LAB_CASE_RECONCILIATION_SQL,
    "case_version_history": history_sql.CASE_VERSION_HISTORY_SQL,
    "daily_workload": dashboards_sql.DAILY_WORKLOAD_SQL,
    "dashboard_cube": dashboards_sql.DASHBOARD_CUBE_SQL,
    "transmission_chains": chains_sql.TRANSMISSION_CHAINS_SQL,
}

RUN_REFERENCE_SQL = {
    "constrained_load": loading_sql.CONSTRAINED_LOAD_SQL,
}
