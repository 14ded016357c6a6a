"""Reference SQL (DuckDB) for descriptive statistics; see ``sql_common``.

Quartiles are stated by their positional rule over ``row_number`` so they
check the ``percentile_disc`` formulation used by the operators.
"""

from casewatch.operators.sql_common import WITH_CASES

FREQUENCY_TABLE_SQL = WITH_CASES + """,
levels AS (SELECT disease_name, count(*) AS frequency FROM clean_cases WHERE disease_name IS NOT NULL GROUP BY 1)
SELECT disease_name, frequency, frequency * 100.0 / sum(frequency) OVER () AS percent,
  CAST(sum(frequency) OVER (ORDER BY disease_name ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_frequency,
  sum(frequency) OVER (ORDER BY disease_name ROWS UNBOUNDED PRECEDING) * 100.0 / sum(frequency) OVER ()
    AS cumulative_percent
FROM levels"""

_FIELDS = ("report_date", "onset_date", "age_group", "sex", "race_ethnicity", "hospitalized", "died")

FREQUENCY_WITH_MISSING_SQL = WITH_CASES + ",\nlong AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{f}' AS field, CAST({f} AS VARCHAR) AS level FROM clean_cases" for f in _FIELDS
) + """
),
levels AS (SELECT field, level, count(*) AS frequency FROM long GROUP BY 1, 2)
SELECT field, level, frequency, frequency * 100.0 / sum(frequency) OVER (PARTITION BY field) AS percent,
  CAST(sum(frequency) OVER (PARTITION BY field ORDER BY level NULLS FIRST ROWS UNBOUNDED PRECEDING) AS BIGINT)
    AS cumulative_frequency,
  sum(frequency) OVER (PARTITION BY field ORDER BY level NULLS FIRST ROWS UNBOUNDED PRECEDING) * 100.0
    / sum(frequency) OVER (PARTITION BY field) AS cumulative_percent
FROM levels"""

CROSSTAB_SQL = WITH_CASES + """,
cells AS (
  SELECT disease_name, hospitalized, count(*) AS frequency FROM clean_cases
  WHERE disease_name IS NOT NULL AND hospitalized IS NOT NULL GROUP BY 1, 2
)
SELECT disease_name, hospitalized, frequency,
  frequency * 100.0 / sum(frequency) OVER () AS percent,
  frequency * 100.0 / sum(frequency) OVER (PARTITION BY disease_name) AS row_percent,
  frequency * 100.0 / sum(frequency) OVER (PARTITION BY hospitalized) AS col_percent,
  CAST(sum(frequency) OVER (PARTITION BY disease_name) AS BIGINT) AS row_total,
  CAST(sum(frequency) OVER (PARTITION BY hospitalized) AS BIGINT) AS col_total
FROM cells"""


def _positional(p: float) -> str:
    j = f"(n * {p})"
    return (
        f"avg(x) FILTER (WHERE ({j} = floor({j}) AND rn IN ({j}, {j} + 1)) "
        f"OR ({j} <> floor({j}) AND rn = ceil({j})))"
    )


def _grouped(filtered_cases: str, value: str) -> str:
    return WITH_CASES + f""",
base AS ({filtered_cases}),
ranked AS (
  SELECT disease_name, {value} AS x,
    row_number() OVER (PARTITION BY disease_name ORDER BY {value}) AS rn,
    count(*) OVER (PARTITION BY disease_name) AS n
  FROM base WHERE disease_name IS NOT NULL AND {value} IS NOT NULL
),
stats AS (
  SELECT disease_name, count(*) AS n, avg(x) AS mean, {_positional(0.5)} AS median, stddev_samp(x) AS std,
    min(x) AS min, {_positional(0.25)} AS p25, {_positional(0.75)} AS p75, max(x) AS max
  FROM ranked GROUP BY disease_name
)
SELECT c.disease_name, COALESCE(s.n, 0) AS n, s.mean, s.median, s.std, s.min, s.p25, s.p75, s.max
FROM (SELECT DISTINCT disease_name FROM base WHERE disease_name IS NOT NULL) c
LEFT JOIN stats s ON c.disease_name = s.disease_name"""


GROUPED_STATISTICS_SQL = _grouped("SELECT * FROM clean_cases", "completeness_score")

CLOSE_TIME_STATISTICS_SQL = _grouped(
    "SELECT * FROM clean_cases WHERE investigation_status IN ('Complete', 'Closed') AND days_to_close IS NOT NULL",
    "days_to_close",
)

OBSERVED_MISSING_COUNTS_SQL = WITH_CASES + """
SELECT count(completeness_score) AS n, count(*) FILTER (WHERE completeness_score IS NULL) AS nmiss FROM clean_cases"""
