"""Reference SQL (DuckDB) for survival curves and outbreak episodes; see ``sql_common``."""

from casewatch.operators.sql_common import WITH_CASES

TIME_TO_CLOSE_SURVIVAL_SQL = WITH_CASES + """,
last AS (SELECT greatest(max(report_date), max(close_date)) AS day FROM clean_cases),
durations AS (
  SELECT disease_name, days_to_close AS days, true AS closed FROM clean_cases
  WHERE disease_name IS NOT NULL AND investigation_status IN ('Complete', 'Closed') AND days_to_close IS NOT NULL
  UNION ALL
  SELECT disease_name, date_diff('day', report_date, (SELECT day FROM last)), false FROM clean_cases
  WHERE disease_name IS NOT NULL AND investigation_status IN ('Open', 'In Progress') AND report_date IS NOT NULL
),
steps AS (
  SELECT disease_name, days, count(*) FILTER (WHERE closed) AS closed_cases,
    CAST(sum(count(*)) OVER (PARTITION BY disease_name ORDER BY days DESC) AS BIGINT) AS at_risk
  FROM durations GROUP BY 1, 2
)
SELECT disease_name, days, at_risk, closed_cases,
  product(1 - closed_cases / at_risk) OVER (PARTITION BY disease_name ORDER BY days) AS share_open
FROM steps WHERE closed_cases > 0"""

OUTBREAK_EPISODES_SQL = WITH_CASES + """,
reports AS (
  SELECT *, report_date - lag(report_date) OVER (PARTITION BY disease_name, jurisdiction_id ORDER BY report_date) > 14 AS starts
  FROM clean_cases
  WHERE outbreak_associated = 'Y' AND report_date IS NOT NULL AND disease_name IS NOT NULL AND jurisdiction_id IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY disease_name, jurisdiction_id ORDER BY report_date) AS episode FROM reports
)
SELECT disease_name, jurisdiction_id, min(report_date) AS episode_start, max(report_date) AS episode_end, count(*) AS case_count,
  count(*) FILTER (WHERE hospitalized = 'Y') AS hospitalized_count, count(*) FILTER (WHERE died = 'Y') AS death_count,
  (SELECT max(report_date) FROM clean_cases) - max(report_date) <= 14 AS is_ongoing
FROM numbered GROUP BY disease_name, jurisdiction_id, episode"""
