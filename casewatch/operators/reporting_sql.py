"""Reference SQL (DuckDB) for the report tables; see ``sql_common``."""

from casewatch.operators.metrics_sql import WEEKLY_CASE_COUNTS_SQL
from casewatch.operators.sql_common import (
    CLEAN_CASES_CTE,
    CLEAN_CONTACTS_CTE,
    CLEAN_LABS_CTE,
    RAW_CASE_COLUMNS,
    WITH_CASES,
    sql_pct,
    with_clean,
)

CLEAN_CASE_FIELDS = tuple(RAW_CASE_COLUMNS.split(", ")) + ("epi_year", "epi_week_num", "epi_week_label")


def missing_long_sql(source: str, fields: tuple[str, ...], table: str) -> str:
    """UNION ALL of one (table, field, total, missing) row per field of ``source``."""
    return "\n  UNION ALL ".join(
        f"SELECT '{table}' AS tbl, '{f}' AS field, count(*) AS total_records, "
        f"count(*) FILTER (WHERE {f} IS NULL) AS missing_count FROM {source}"
        for f in fields
    )


_CLEAN_MISSING = WITH_CASES + f""",
miss AS (
  {missing_long_sql('clean_cases', CLEAN_CASE_FIELDS, 'cases')}
),
report AS (
  SELECT field, total_records, missing_count,
    {sql_pct('missing_count', 'total_records')} AS pct_missing,
    {sql_pct('total_records - missing_count', 'total_records')} AS completeness_pct
  FROM miss
)"""

EPIDEMIC_CURVE_SQL = f"""
WITH weekly AS ({WEEKLY_CASE_COUNTS_SQL}),
top_diseases AS (
  SELECT disease_name FROM weekly GROUP BY disease_name ORDER BY sum(case_count) DESC, disease_name LIMIT 5
)
SELECT disease_name, epi_year, epi_week_num, epi_week_label, case_count
FROM weekly WHERE disease_name IN (SELECT disease_name FROM top_diseases)"""

INCOMPLETE_FIELDS_SQL = _CLEAN_MISSING + " SELECT field, completeness_pct FROM report WHERE pct_missing > 0"

TOP_MISSING_FIELDS_SQL = _CLEAN_MISSING + """
SELECT field, total_records, missing_count, completeness_pct, COALESCE(completeness_pct < 95, false) AS below_target
FROM report ORDER BY pct_missing DESC NULLS LAST, field LIMIT 10"""

DISEASE_DISTRIBUTION_SQL = WITH_CASES + """
SELECT disease_name, count(*) AS case_count FROM clean_cases WHERE disease_name IS NOT NULL GROUP BY 1"""

DISEASE_SUMMARY_SQL = f"""
WITH weekly AS ({WEEKLY_CASE_COUNTS_SQL})
SELECT disease_name, CAST(sum(case_count) AS BIGINT) AS total_cases,
  CAST(sum(hospitalized_count) AS BIGINT) AS hospitalizations, CAST(sum(death_count) AS BIGINT) AS deaths
FROM weekly GROUP BY disease_name"""

RUN_SUMMARY_SQL = with_clean(CLEAN_CASES_CTE, CLEAN_LABS_CTE, CLEAN_CONTACTS_CTE) + """
SELECT (SELECT count(*) FROM case_reports) AS raw_cases,
  (SELECT count(*) FROM clean_cases) AS cleaned_cases,
  (SELECT count(*) FROM lab_results) AS raw_lab_results,
  (SELECT count(*) FROM clean_lab_results) AS cleaned_lab_results,
  (SELECT count(*) FROM contacts) AS raw_contacts,
  (SELECT count(*) FROM clean_contacts) AS cleaned_contacts,
  (SELECT count(*) FROM clean_cases) AS analytical_rows,
  CAST(45 AS INTEGER) AS analytical_columns,
  (SELECT count(DISTINCT epi_week_label) FROM clean_cases) AS distinct_weeks,
  (SELECT count(DISTINCT disease_name) FROM clean_cases) AS distinct_diseases,
  (SELECT count(DISTINCT jurisdiction_id) FROM clean_cases) AS distinct_jurisdictions"""
