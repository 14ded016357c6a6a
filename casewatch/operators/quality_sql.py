"""Reference SQL (DuckDB) for validation of the raw feeds; see ``sql_common``."""

from casewatch.operators.reporting_sql import missing_long_sql
from casewatch.operators.sql_common import FIRST_CASE_REPORTS_CTE, sql_date, sql_pct, with_clean
from casewatch.schema import CASE_REPORTS, CONTACTS, LAB_RESULTS

_CASE_FIELDS = tuple(CASE_REPORTS.fieldNames())
_LAB_FIELDS = tuple(LAB_RESULTS.fieldNames())
_CONTACT_FIELDS = tuple(CONTACTS.fieldNames())


def _status(p: str) -> str:
    return f"CASE WHEN {p} > 20 THEN 'ALERT — >20% missing' WHEN {p} > 10 THEN 'WARNING — >10% missing' ELSE 'OK' END"


MISSINGNESS_REPORT_SQL = f"""
WITH miss AS (
  {missing_long_sql('case_reports', _CASE_FIELDS, 'case_reports')}
  UNION ALL {missing_long_sql('lab_results', _LAB_FIELDS, 'lab_results')}
  UNION ALL {missing_long_sql('contacts', _CONTACT_FIELDS, 'contacts')}
)
SELECT tbl AS "table", field, total_records, missing_count,
  {sql_pct('missing_count', 'total_records')} AS pct_missing,
  {sql_pct('total_records - missing_count', 'total_records')} AS completeness_pct,
  {_status(sql_pct('missing_count', 'total_records'))} AS status
FROM miss"""

_KEY_FIELDS = ("disease_code", "report_date", "onset_date", "age_years", "sex", "hospitalized", "investigation_status")

KEY_FIELD_MISSINGNESS_SQL = f"""
WITH miss AS ({missing_long_sql('case_reports', _KEY_FIELDS, 'case_reports')})
SELECT field, missing_count, {sql_pct('missing_count', 'total_records')} AS pct_missing,
  COALESCE({sql_pct('missing_count', 'total_records')} > 10, false) AS warning
FROM miss"""

COMPLETENESS_OVERVIEW_SQL = "SELECT count(*) AS total_records, " + ", ".join(
    f"{sql_pct(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)')} AS pct_missing_{label}"
    for label, c in (("report_date", "report_date"), ("onset_date", "onset_date"), ("age", "age_years"),
                     ("sex", "sex"), ("race", "race_ethnicity"), ("hosp", "hospitalized"), ("died", "died"))
) + " FROM case_reports"

DUPLICATE_KEY_COUNTS_SQL = "SELECT case_id, count(*) AS dupe_count FROM case_reports GROUP BY case_id HAVING count(*) > 1"

DUPLICATE_ROWS_SQL = """
SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY case_id) AS n FROM case_reports) WHERE n > 1"""

ORPHAN_ROWS_SQL = """
SELECT 'lab_results' AS child_table, lab_id AS child_id, record_seq, case_id AS missing_key FROM lab_results l
WHERE NOT EXISTS (SELECT 1 FROM case_reports c WHERE c.case_id = l.case_id)
UNION ALL
SELECT 'contacts', contact_id, record_seq, case_id FROM contacts k
WHERE NOT EXISTS (SELECT 1 FROM case_reports c WHERE c.case_id = k.case_id)
UNION ALL
SELECT 'case_reports', case_id, record_seq, jurisdiction_id FROM case_reports c
WHERE NOT EXISTS (SELECT 1 FROM jurisdictions j WHERE j.jurisdiction_id = c.jurisdiction_id)"""

ORPHAN_COUNTS_SQL = """
SELECT l.case_id, count(*) AS orphaned_lab_records FROM lab_results l
LEFT JOIN (SELECT DISTINCT case_id FROM case_reports) c ON l.case_id = c.case_id
WHERE c.case_id IS NULL GROUP BY l.case_id"""


def _invalid(c: str, codes: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{v}'" for v in codes)
    return f"({c} IS NOT NULL AND {c} NOT IN ({listed}))"


_YNU = ("Y", "N", "U")
_CASE_CODES = (
    ("sex", ("M", "F", "U")), ("hospitalized", _YNU), ("icu_admission", _YNU), ("died", _YNU),
    ("case_status", ("Confirmed", "Probable", "Suspect")),
    ("investigation_status", ("Open", "In Progress", "Complete", "Closed", "Unable to Complete")),
    ("imported_flag", ("Y", "N")), ("outbreak_associated", ("Y", "N")),
)
_LAB_CODES = (("result", ("Positive", "Negative", "Indeterminate", "Pending")),)

INVALID_CODE_COUNTS_SQL = "\nUNION ALL ".join(
    [f"SELECT 'case_reports' AS table_name, '{c}' AS field, count(*) FILTER (WHERE {_invalid(c, v)}) AS invalid_count "
     f"FROM case_reports" for c, v in _CASE_CODES]
    + [f"SELECT 'lab_results', '{c}', count(*) FILTER (WHERE {_invalid(c, v)}) FROM lab_results" for c, v in _LAB_CODES]
)

INVALID_CODE_ROWS_SQL = "SELECT case_id, sex, hospitalized, icu_admission, died, case_status FROM case_reports WHERE " + " OR ".join(
    _invalid(c, v) for c, v in _CASE_CODES[:5]
)

DATE_ORDER_VIOLATIONS_SQL = f"""
SELECT 'case_reports' AS source_table, case_id AS record_id, record_seq,
  {sql_date('onset_date')} AS earlier_date, {sql_date('report_date')} AS later_date
FROM case_reports WHERE {sql_date('onset_date')} > {sql_date('report_date')}
UNION ALL
SELECT 'lab_results', lab_id, record_seq, {sql_date('collection_date')}, {sql_date('result_date')}
FROM lab_results WHERE {sql_date('collection_date')} > {sql_date('result_date')}"""

DATE_ORDER_FLAG_SQL = with_clean(FIRST_CASE_REPORTS_CTE) + f"""
SELECT case_id, record_seq,
  CAST(CASE WHEN {sql_date('onset_date')} > {sql_date('report_date')} THEN 1 ELSE 0 END AS INTEGER) AS _date_logic_error
FROM first_case_reports"""

CONDITIONAL_VIOLATIONS_SQL = """
SELECT case_id, record_seq, hospitalized, icu_admission FROM case_reports
WHERE icu_admission = 'Y' AND hospitalized IS DISTINCT FROM 'Y'"""

ICU_WITHOUT_HOSPITALIZATION_SQL = """
SELECT case_id, hospitalized, icu_admission FROM case_reports
WHERE icu_admission = 'Y' AND (hospitalized = 'N' OR hospitalized IS NULL)"""


def _check_counts(table: str, rows: list[tuple[str, str, str]]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{field}' AS field, "
        f"count(*) FILTER (WHERE {cond}) AS violations FROM {table}"
        for check, field, cond in rows
    )


def _dup(table: str, key: str) -> str:
    return (
        f"SELECT '{table}', 'duplicate_key', '{key}', CAST(COALESCE(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) "
        f"FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key})"
    )


def _orphan(table: str, key: str, parent: str, parent_key: str) -> str:
    return (
        f"SELECT '{table}', 'orphan', '{key}', count(*) FROM {table} t "
        f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = t.{key})"
    )


VALIDATION_SUITE_SQL = "\nUNION ALL ".join(
    [
        _check_counts(
            "case_reports",
            [("missing", f, f"{f} IS NULL") for f in _CASE_FIELDS]
            + [("invalid_code", c, _invalid(c, v)) for c, v in _CASE_CODES]
            + [("date_order", "onset_date", f"{sql_date('onset_date')} > {sql_date('report_date')}"),
               ("conditional", "icu_admission", "icu_admission = 'Y' AND hospitalized IS DISTINCT FROM 'Y'")],
        ),
        _check_counts(
            "lab_results",
            [("missing", f, f"{f} IS NULL") for f in _LAB_FIELDS]
            + [("invalid_code", c, _invalid(c, v)) for c, v in _LAB_CODES]
            + [("date_order", "collection_date", f"{sql_date('collection_date')} > {sql_date('result_date')}")],
        ),
        _check_counts("contacts", [("missing", f, f"{f} IS NULL") for f in _CONTACT_FIELDS]),
        _dup("case_reports", "case_id"),
        _dup("lab_results", "lab_id"),
        _dup("contacts", "contact_id"),
        _orphan("lab_results", "case_id", "case_reports", "case_id"),
        _orphan("contacts", "case_id", "case_reports", "case_id"),
        _orphan("case_reports", "jurisdiction_id", "jurisdictions", "jurisdiction_id"),
    ]
)


def _rule(table: str, rule: str, column: str, count_expr: str, source: str | None = None) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
        f"CAST({count_expr} AS BIGINT) AS violations FROM {source or table}"
    )


_NOT_NULL = {
    "case_reports": ("disease_code", "disease_name", "report_source", "jurisdiction_id", "case_status",
                     "investigation_status", "data_source"),
    "lab_results": ("case_id", "specimen_type", "test_type", "result", "lab_name"),
    "contacts": ("case_id", "contact_status"),
    "jurisdictions": ("jurisdiction_name", "region", "population_2022", "urban_rural_class",
                      "health_department_capacity"),
}
_KEYS = {"case_reports": "case_id", "lab_results": "lab_id", "contacts": "contact_id", "jurisdictions": "jurisdiction_id"}

CONSTRAINT_AUDIT_SQL = "\nUNION ALL ".join(
    [_rule(t, "primary_key", k, f"count(*) - count(DISTINCT {k})") for t, k in _KEYS.items()]
    + [_rule(t, "not_null", c, f"count(*) FILTER (WHERE {c} IS NULL)") for t, cols in _NOT_NULL.items() for c in cols]
    + [_rule("case_reports", "check", c, f"count(*) FILTER (WHERE {_invalid(c, v)})") for c, v in _CASE_CODES[:5]]
    + [_rule("case_reports", "check", "completeness_score",
             "count(*) FILTER (WHERE completeness_score IS NOT NULL AND NOT (completeness_score BETWEEN 0 AND 100))")]
    + [_rule("lab_results", "check", "result", f"count(*) FILTER (WHERE {_invalid('result', _LAB_CODES[0][1])})")]
    + [
        _rule(t, "foreign_key", "case_id", "count(*)",
              f"{t} x WHERE x.case_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM case_reports c WHERE c.case_id = x.case_id)")
        for t in ("lab_results", "contacts")
    ]
)

TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS tbl, count(*) AS row_count FROM {t}" for t in ("case_reports", "lab_results", "contacts", "jurisdictions")
)
