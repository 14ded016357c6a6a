"""Reference SQL (DuckDB) for the contact tracing measures; see ``sql_common``."""

from casewatch.operators.sql_common import CLEAN_CASES_CTE, CLEAN_CONTACTS_CTE, sql_pct, sql_round, with_clean

_BOTH = with_clean(CLEAN_CASES_CTE, CLEAN_CONTACTS_CTE)

CONTACT_TRACING_METRICS_SQL = _BOTH + f""",
agg AS (
  SELECT c.jurisdiction_id, c.disease_name, count(DISTINCT k.case_id) AS total_cases_traced,
    count(*) AS total_contacts,
    count(*) FILTER (WHERE k.contact_status = 'Completed') AS contacts_completed,
    count(*) FILTER (WHERE k.contact_status = 'Lost to Follow-up') AS contacts_ltf,
    count(*) FILTER (WHERE k.became_case = 'Y') AS contacts_became_cases
  FROM clean_contacts k JOIN clean_cases c ON k.case_id = c.case_id
  WHERE c.jurisdiction_id IS NOT NULL AND c.disease_name IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, {sql_pct('contacts_completed', 'total_contacts')} AS pct_contacts_completed,
  {sql_pct('contacts_became_cases', 'total_contacts')} AS secondary_attack_rate,
  {sql_pct('contacts_ltf', 'total_contacts')} AS loss_to_followup_rate
FROM agg"""

TRACING_COVERAGE_SQL = _BOTH + f""",
agg AS (
  SELECT c.disease_name, count(DISTINCT c.case_id) AS total_cases,
    count(DISTINCT k.case_id) AS cases_with_contacts, count(k.case_id) AS total_contacts
  FROM clean_cases c LEFT JOIN clean_contacts k ON c.case_id = k.case_id
  GROUP BY 1
)
SELECT disease_name, total_cases, cases_with_contacts,
  {sql_pct('cases_with_contacts', 'total_cases')} AS pct_cases_traced, total_contacts,
  {sql_round('total_contacts / NULLIF(cases_with_contacts, 0)')} AS avg_contacts_per_case
FROM agg"""

SECONDARY_ATTACK_RATE_SQL = _BOTH + f""",
agg AS (
  SELECT c.disease_name, count(*) AS total_contacts,
    count(*) FILTER (WHERE k.became_case = 'Y') AS became_cases,
    count(*) FILTER (WHERE k.contact_status = 'Lost to Follow-up') AS lost_to_followup
  FROM clean_contacts k JOIN clean_cases c ON k.case_id = c.case_id GROUP BY 1
)
SELECT disease_name, total_contacts, became_cases,
  {sql_pct('became_cases', 'total_contacts')} AS secondary_attack_rate, lost_to_followup,
  {sql_pct('lost_to_followup', 'total_contacts')} AS loss_to_followup_rate
FROM agg"""

EXPOSURE_SETTINGS_SQL = with_clean(CLEAN_CONTACTS_CTE) + f"""
SELECT exposure_setting, count(*) AS contact_count,
  {sql_pct('count(*)', 'sum(count(*)) OVER ()')} AS pct_of_total,
  count(*) FILTER (WHERE became_case = 'Y') AS became_cases,
  {sql_pct("count(*) FILTER (WHERE became_case = 'Y')", 'count(*)')} AS attack_rate
FROM clean_contacts WHERE exposure_setting IS NOT NULL GROUP BY exposure_setting"""
