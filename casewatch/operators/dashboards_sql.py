"""Reference SQL (DuckDB) for the dashboard tables; see ``sql_common``."""

from casewatch.operators.sql_common import CLEAN_CASES_CTE, CLEAN_CONTACTS_CTE, WITH_CASES, with_clean

DAILY_WORKLOAD_SQL = with_clean(CLEAN_CASES_CTE, CLEAN_CONTACTS_CTE) + """,
days AS (
  SELECT CAST(unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS DATE) AS day FROM clean_cases
),
open_cases AS (
  SELECT jurisdiction_id, day, count(*) AS n FROM clean_cases JOIN days ON report_date <= day
    AND (day < close_date OR (close_date IS NULL AND investigation_status IN ('Open', 'In Progress')))
  GROUP BY ALL
),
monitored AS (
  SELECT c.jurisdiction_id, day, count(*) AS n FROM clean_contacts t JOIN clean_cases c ON t.case_id = c.case_id
    JOIN days ON t.contact_date <= day AND date_diff('day', t.contact_date, day) < t.days_monitored
  GROUP BY ALL
),
places AS (SELECT DISTINCT jurisdiction_id FROM clean_cases WHERE jurisdiction_id IS NOT NULL)
SELECT p.jurisdiction_id, d.day, COALESCE(o.n, 0) AS open_investigations, COALESCE(m.n, 0) AS contacts_monitored
FROM places p CROSS JOIN days d
  LEFT JOIN open_cases o ON o.jurisdiction_id = p.jurisdiction_id AND o.day = d.day
  LEFT JOIN monitored m ON m.jurisdiction_id = p.jurisdiction_id AND m.day = d.day"""

DASHBOARD_CUBE_SQL = WITH_CASES + """,
placed AS (
  SELECT CAST(year(c.report_date) AS INTEGER) AS report_year, c.disease_name, j.region, c.age_group,
    c.hospitalized, c.died, c.jurisdiction_id
  FROM clean_cases c LEFT JOIN jurisdictions j ON c.jurisdiction_id = j.jurisdiction_id
)
SELECT concat_ws(',', CASE WHEN grouping(report_year) = 0 THEN 'report_year' END,
    CASE WHEN grouping(disease_name) = 0 THEN 'disease_name' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
    CASE WHEN grouping(age_group) = 0 THEN 'age_group' END) AS level,
  report_year, disease_name, region, age_group, count(*) AS case_count,
  count(*) FILTER (WHERE hospitalized = 'Y') AS hospitalized_count, count(*) FILTER (WHERE died = 'Y') AS death_count,
  count(DISTINCT jurisdiction_id) AS reporting_jurisdictions
FROM placed GROUP BY CUBE (report_year, disease_name, region, age_group)"""
