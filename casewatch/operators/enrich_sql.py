"""Reference SQL (DuckDB) for the analytical dataset and its parts; see ``sql_common``."""

from casewatch.operators.sql_common import CLEAN_CASES_CTE, CLEAN_CONTACTS_CTE, CLEAN_LABS_CTE, WITH_CASES, with_clean

ENRICH_JURISDICTION_SQL = WITH_CASES + """
SELECT c.case_id, c.jurisdiction_id, j.jurisdiction_name, j.region, j.population_2022, j.urban_rural_class,
  j.health_department_capacity
FROM clean_cases c LEFT JOIN jurisdictions j ON c.jurisdiction_id = j.jurisdiction_id"""

_LABS_PER_CASE = """
labs_per_case AS (
  SELECT case_id, count(*) AS n_lab_tests, max(CASE WHEN result = 'Positive' THEN 1 ELSE 0 END) AS any_positive,
    min(days_to_result) AS days_to_first_result
  FROM clean_lab_results GROUP BY case_id
)"""

_CONTACTS_PER_CASE = """
contacts_per_case AS (
  SELECT case_id, count(*) AS n_contacts_identified,
    count(*) FILTER (WHERE became_case = 'Y') AS n_contacts_became_case,
    count(*) FILTER (WHERE contact_status = 'Lost to Follow-up') AS n_lost_to_followup
  FROM clean_contacts GROUP BY case_id
)"""

LAB_ROLLUP_SQL = with_clean(CLEAN_CASES_CTE, CLEAN_LABS_CTE, _LABS_PER_CASE) + """
SELECT c.case_id, COALESCE(l.n_lab_tests, 0) AS n_lab_tests, CAST(COALESCE(l.any_positive, 0) AS INTEGER) AS any_positive,
  l.days_to_first_result
FROM clean_cases c LEFT JOIN labs_per_case l ON c.case_id = l.case_id"""

CONTACT_ROLLUP_SQL = with_clean(CLEAN_CASES_CTE, CLEAN_CONTACTS_CTE, _CONTACTS_PER_CASE) + """
SELECT c.case_id, COALESCE(k.n_contacts_identified, 0) AS n_contacts_identified,
  COALESCE(k.n_contacts_became_case, 0) AS n_contacts_became_case,
  COALESCE(k.n_lost_to_followup, 0) AS n_lost_to_followup
FROM clean_cases c LEFT JOIN contacts_per_case k ON c.case_id = k.case_id"""

_INDICATORS = """
  CAST(CASE WHEN c.hospitalized = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS hospitalized_binary,
  CAST(CASE WHEN c.died = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS died_binary,
  CAST(CASE WHEN c.case_status = 'Confirmed' THEN 1 ELSE 0 END AS INTEGER) AS confirmed_binary,
  CAST(CASE WHEN c.investigation_status IN ('Complete', 'Closed') THEN 1 ELSE 0 END AS INTEGER)
    AS investigation_complete_binary,
  CAST(year(c.report_date) AS INTEGER) AS report_year"""

CASE_INDICATORS_SQL = WITH_CASES + f" SELECT c.case_id, {_INDICATORS} FROM clean_cases c"

ANALYTICAL_DATASET_SQL = with_clean(CLEAN_CASES_CTE, CLEAN_LABS_CTE, CLEAN_CONTACTS_CTE, _LABS_PER_CASE, _CONTACTS_PER_CASE) + f"""
SELECT c.*, j.jurisdiction_name, j.region, j.population_2022, j.urban_rural_class, j.health_department_capacity,
  COALESCE(l.n_lab_tests, 0) AS n_lab_tests, CAST(COALESCE(l.any_positive, 0) AS INTEGER) AS any_positive,
  l.days_to_first_result,
  COALESCE(k.n_contacts_identified, 0) AS n_contacts_identified,
  COALESCE(k.n_contacts_became_case, 0) AS n_contacts_became_case,
  COALESCE(k.n_lost_to_followup, 0) AS n_lost_to_followup,
  {_INDICATORS}
FROM clean_cases c
LEFT JOIN jurisdictions j ON c.jurisdiction_id = j.jurisdiction_id
LEFT JOIN labs_per_case l ON c.case_id = l.case_id
LEFT JOIN contacts_per_case k ON c.case_id = k.case_id"""
