"""Reference SQL (DuckDB) for the laboratory measures; see ``sql_common``."""

from casewatch.operators.sql_common import CLEAN_CASES_CTE, CLEAN_LABS_CTE, sql_pct, with_clean

LAB_TURNAROUND_BY_LAB_SQL = with_clean(CLEAN_LABS_CTE) + """,
ranked AS (
  SELECT lab_name, test_type, days_to_result AS d,
    row_number() OVER (PARTITION BY lab_name, test_type ORDER BY days_to_result NULLS LAST) AS rn,
    count(days_to_result) OVER (PARTITION BY lab_name, test_type) AS n
  FROM clean_lab_results
)
SELECT lab_name, test_type, count(*) AS tests, count(d) AS timed_tests,
  avg(d) FILTER (WHERE rn IN ((n + 1) // 2, n // 2 + 1)) AS median_days,
  avg(d) FILTER (WHERE rn IN ((9 * n + 9) // 10, 9 * n // 10 + 1)) AS p90_days
FROM ranked GROUP BY lab_name, test_type"""

WEEKLY_POSITIVITY_SQL = with_clean(CLEAN_CASES_CTE, CLEAN_LABS_CTE) + f"""
SELECT c.disease_name, CAST(isoyear(l.collection_date) AS INTEGER) AS epi_year,
  CAST(weekofyear(l.collection_date) AS INTEGER) AS epi_week_num, count(*) AS tests,
  count(*) FILTER (WHERE l.result = 'Positive') AS positive_tests,
  {sql_pct("count(*) FILTER (WHERE l.result = 'Positive')", 'count(*)')} AS positivity_pct
FROM clean_lab_results l JOIN clean_cases c ON l.case_id = c.case_id
WHERE c.disease_name IS NOT NULL AND l.collection_date IS NOT NULL GROUP BY 1, 2, 3"""

LAB_CASE_RECONCILIATION_SQL = with_clean(CLEAN_CASES_CTE, CLEAN_LABS_CTE) + """,
ids AS (SELECT case_id FROM clean_cases UNION SELECT case_id FROM clean_lab_results),
known AS (
  SELECT i.case_id, any_value(c.record_seq) IS NOT NULL AS reported, any_value(c.case_status) AS case_status,
    count(l.record_seq) AS tests, count(*) FILTER (WHERE l.result = 'Positive') AS positive_tests,
    max(l.result_date) AS last_result_date
  FROM ids i LEFT JOIN clean_cases c ON i.case_id = c.case_id LEFT JOIN clean_lab_results l ON i.case_id = l.case_id
  WHERE i.case_id IS NOT NULL GROUP BY i.case_id
)
SELECT case_id, CASE WHEN positive_tests = 0 THEN 'NO_POSITIVE_TEST' WHEN reported THEN 'NOT_CONFIRMED'
  ELSE 'NO_CASE_REPORT' END AS finding, case_status, tests, positive_tests, last_result_date
FROM known WHERE (positive_tests > 0) <> (case_status IS NOT DISTINCT FROM 'Confirmed')"""
