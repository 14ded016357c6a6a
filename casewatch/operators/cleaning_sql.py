"""Reference SQL (DuckDB) for the cleaning operators; see ``sql_common``."""

from casewatch.operators.sql_common import (
    CLEAN_CASES_CTE,
    CLEAN_CONTACTS_CTE,
    CLEAN_LABS_CTE,
    FIRST_CASE_REPORTS_CTE,
    RAW_CASE_COLUMNS,
    WITH_CASES,
    sql_age_group,
    sql_bad_date,
    sql_code,
    sql_date,
    sql_flags,
    with_clean,
)

REMOVE_DUPLICATES_SQL = with_clean(FIRST_CASE_REPORTS_CTE) + " SELECT * FROM first_case_reports"

STANDARDIZE_DATES_SQL = f"""
SELECT record_seq, case_id,
  {sql_date('report_date')} AS report_date,
  {sql_date('onset_date')} AS onset_date,
  {sql_date('close_date')} AS close_date,
  CAST(CASE WHEN {sql_bad_date('report_date')} OR {sql_bad_date('onset_date')} OR {sql_bad_date('close_date')}
       THEN 1 ELSE 0 END AS INTEGER) AS _date_parse_errors
FROM case_reports"""

STANDARDIZE_CODES_SQL = f"""
SELECT record_seq, case_id,
  {sql_code('sex', ('M', 'F', 'U'), 'U')} AS sex,
  {sql_code('hospitalized', ('Y', 'N', 'U'), 'U')} AS hospitalized,
  {sql_code('icu_admission', ('Y', 'N', 'U'), 'U')} AS icu_admission,
  {sql_code('died', ('Y', 'N', 'U'), 'U')} AS died
FROM case_reports"""

DERIVE_AGE_GROUP_SQL = f"""
SELECT record_seq, case_id, age_years, COALESCE(age_group, {sql_age_group()}) AS age_group FROM case_reports"""

ADD_EPI_WEEK_SQL = f"""
SELECT record_seq, case_id, d AS report_date,
  CAST(isoyear(d) AS INTEGER) AS epi_year,
  CAST(weekofyear(d) AS INTEGER) AS epi_week_num,
  CAST(isoyear(d) AS VARCHAR) || '-W' || lpad(CAST(weekofyear(d) AS VARCHAR), 2, '0') AS epi_week_label
FROM (SELECT *, {sql_date('report_date')} AS d FROM case_reports)"""

QUALITY_FLAGS_SQL = f"SELECT record_seq, case_id, {sql_flags()} AS _dq_flags FROM case_reports"

CLEAN_CASES_SQL = WITH_CASES + " SELECT * FROM clean_cases"

CLEAN_LAB_RESULTS_SQL = with_clean(CLEAN_LABS_CTE) + " SELECT * FROM clean_lab_results"

CLEAN_CONTACTS_SQL = with_clean(CLEAN_CONTACTS_CTE) + " SELECT * FROM clean_contacts"

RECORD_COMPLETENESS_SQL = WITH_CASES + """
SELECT case_id, round(100.0 * (
    (disease_code IS NOT NULL)::INTEGER + (report_date IS NOT NULL)::INTEGER + (onset_date IS NOT NULL)::INTEGER
  + (age_years IS NOT NULL)::INTEGER + (sex IS NOT NULL)::INTEGER + (hospitalized IS NOT NULL)::INTEGER
  + (investigation_status IS NOT NULL)::INTEGER + (close_date IS NOT NULL)::INTEGER) / 8, 1) AS completeness_pct
FROM clean_cases"""

ELAPSED_DAYS_SQL = with_clean(CLEAN_CASES_CTE, CLEAN_LABS_CTE) + """
SELECT 'case' AS source, case_id AS record_id, CAST(close_date - report_date AS INTEGER) AS days FROM clean_cases
UNION ALL
SELECT 'lab', lab_id, CAST(result_date - collection_date AS INTEGER) FROM clean_lab_results"""

_COMPARE = ", ".join(c for c in RAW_CASE_COLUMNS.split(", ") if c not in ("case_id", "received_at", "record_seq"))

NEAR_DUPLICATES_SQL = with_clean(FIRST_CASE_REPORTS_CTE) + f"""
SELECT {RAW_CASE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_COMPARE} ORDER BY record_seq) AS rn2 FROM first_case_reports
) WHERE rn2 = 1"""
