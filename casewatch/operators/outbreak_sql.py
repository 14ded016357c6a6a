"""Reference SQL (DuckDB) for outbreak detection; see ``sql_common``."""

from casewatch.operators.sql_common import WITH_CASES, sql_pct, sql_round

_WEEKLY = """,
weekly AS (
  SELECT disease_name, epi_year, epi_week_num, count(*) AS case_count
  FROM clean_cases WHERE report_date IS NOT NULL GROUP BY 1, 2, 3
)"""

SEASONAL_BASELINE_SQL = WITH_CASES + _WEEKLY + """
SELECT disease_name, epi_week_num, avg(case_count) AS historical_mean,
  (max(case_count) - min(case_count)) / 4.0 AS approx_stddev
FROM weekly GROUP BY 1, 2"""

OUTBREAK_ALERTS_SQL = WITH_CASES + _WEEKLY + f""",
baseline AS (
  SELECT disease_name, epi_week_num, avg(case_count) AS m, (max(case_count) - min(case_count)) / 4.0 AS s
  FROM weekly GROUP BY 1, 2
),
latest AS (SELECT max(year(report_date)) AS y FROM clean_cases)
SELECT w.disease_name, w.epi_year, w.epi_week_num, w.case_count AS current_count,
  {sql_round('b.m')} AS historical_mean,
  {sql_round('b.m + 2 * b.s')} AS alert_threshold_2sd,
  {sql_round('b.m + 3 * b.s')} AS alert_threshold_3sd,
  CASE WHEN w.case_count > b.m + 3 * b.s THEN 'HIGH ALERT' WHEN w.case_count > b.m + 2 * b.s THEN 'ALERT'
       ELSE 'Within Expected Range' END AS alert_status
FROM weekly w
JOIN baseline b ON w.disease_name IS NOT DISTINCT FROM b.disease_name AND w.epi_week_num = b.epi_week_num
WHERE w.epi_year = (SELECT y FROM latest)"""

OUTBREAK_CLUSTERS_SQL = WITH_CASES + f""",
cells AS (
  SELECT disease_name, jurisdiction_id, outbreak_associated, count(*) AS case_count
  FROM clean_cases WHERE outbreak_associated IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, {sql_pct('case_count', 'sum(case_count) OVER (PARTITION BY disease_name)')} AS pct_of_disease FROM cells"""

ROLLING_ALERTS_SQL = WITH_CASES + """,
weekly AS (
  SELECT disease_name, epi_year, epi_week_num, count(*) AS case_count,
    CAST(make_date(epi_year, 1, 4) - (isodow(make_date(epi_year, 1, 4)) - 1) * INTERVAL 1 DAY
         + (epi_week_num - 1) * INTERVAL 7 DAY AS DATE) AS monday
  FROM clean_cases WHERE epi_week_label IS NOT NULL AND disease_name IS NOT NULL GROUP BY 1, 2, 3
),
bounds AS (SELECT min(monday) AS lo, max(monday) AS hi FROM weekly),
weeks AS (SELECT CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 7 DAY)) AS DATE) AS monday FROM bounds),
spine AS (
  SELECT d.disease_name, w.monday, COALESCE(x.case_count, 0) AS case_count
  FROM (SELECT DISTINCT disease_name FROM weekly) d CROSS JOIN weeks w
  LEFT JOIN weekly x ON x.disease_name = d.disease_name AND x.monday = w.monday
),
rolled AS (
  SELECT *,
    avg(case_count) OVER (PARTITION BY disease_name ORDER BY monday ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS m,
    count(*) OVER (PARTITION BY disease_name ORDER BY monday ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS k
  FROM spine
)
SELECT disease_name, CAST(isoyear(monday) AS INTEGER) AS epi_year, CAST(weekofyear(monday) AS INTEGER) AS epi_week_num,
  CAST(case_count AS BIGINT) AS case_count, CASE WHEN k = 4 THEN m END AS rolling_mean,
  COALESCE(k = 4 AND case_count > 2.0 * m, false) AS alert
FROM rolled"""
