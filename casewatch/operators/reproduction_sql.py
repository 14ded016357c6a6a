"""Reference SQL (DuckDB) for reproduction numbers; see ``sql_common``."""

from casewatch.operators.sql_common import CLEAN_CASES_CTE, CLEAN_CONTACTS_CTE

REPRODUCTION_NUMBER_SQL = f"""WITH {CLEAN_CASES_CTE}, {CLEAN_CONTACTS_CTE},
dated AS (SELECT * FROM clean_cases WHERE disease_name IS NOT NULL AND report_date IS NOT NULL),
pairs AS (
  SELECT DISTINCT a.disease_name, a.case_id AS a, b.case_id AS b, date_diff('day', a.report_date, b.report_date) AS days
  FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY record_seq) AS rn FROM contact_case_links) m
    JOIN clean_contacts t ON t.contact_id = m.contact_id
    JOIN dated a ON a.case_id = t.case_id
    JOIN dated b ON b.case_id = m.resulting_case_id AND b.disease_name = a.disease_name
  WHERE m.rn = 1 AND a.case_id <> b.case_id
),
spans AS (SELECT disease_name, days, count(*) / sum(count(*)) OVER (PARTITION BY disease_name) AS share FROM pairs WHERE days >= 1 GROUP BY 1, 2),
counts AS (
  SELECT disease_name, report_date, count(*) AS n, count(*) FILTER (WHERE imported_flag IS DISTINCT FROM 'Y') AS n_local
  FROM dated GROUP BY 1, 2
),
calendar AS (
  SELECT disease_name, CAST(unnest(generate_series(date_trunc('week', min(report_date)), date_trunc('week', max(report_date)) + INTERVAL 6 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM dated WHERE disease_name IN (SELECT disease_name FROM spans) GROUP BY 1
),
pressure AS (
  SELECT c.disease_name, c.report_date + CAST(s.days AS INTEGER) AS day, sum(c.n * s.share) AS expected
  FROM counts c JOIN spans s USING (disease_name) GROUP BY 1, 2
)
SELECT k.disease_name, CAST(isoyear(k.day) AS INTEGER) AS epi_year, CAST(weekofyear(k.day) AS INTEGER) AS epi_week_num,
  CAST(coalesce(sum(c.n), 0) AS BIGINT) AS case_count, CAST(coalesce(sum(c.n_local), 0) AS BIGINT) AS local_cases,
  coalesce(sum(p.expected), 0) AS infectious_pressure,
  coalesce(sum(c.n_local), 0) / nullif(coalesce(sum(p.expected), 0), 0) AS reproduction_number
FROM calendar k
  LEFT JOIN counts c ON c.disease_name = k.disease_name AND c.report_date = k.day
  LEFT JOIN pressure p ON p.disease_name = k.disease_name AND p.day = k.day
GROUP BY 1, 2, 3"""
