"""Reference SQL (DuckDB) for the constrained load counts; see ``sql_common``.

A key loads exactly once when any of its rows passes the row rules, so the
loaded count of a table is the number of distinct keys among passing rows.
"""


def _codes(c: str, valid: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{v}'" for v in valid)
    return f"({c} IS NULL OR {c} IN ({listed}))"


_YNU = ("Y", "N", "U")
_CASE_PASS = " AND ".join(
    [f"{c} IS NOT NULL" for c in ("case_id", "disease_code", "disease_name", "report_source", "jurisdiction_id",
                                  "case_status", "investigation_status", "data_source")]
    + [_codes("sex", ("M", "F", "U")), _codes("hospitalized", _YNU), _codes("icu_admission", _YNU),
       _codes("died", _YNU), _codes("case_status", ("Confirmed", "Probable", "Suspect")),
       "(completeness_score IS NULL OR completeness_score BETWEEN 0 AND 100)"]
)
_LAB_PASS = " AND ".join(
    [f"{c} IS NOT NULL" for c in ("lab_id", "case_id", "specimen_type", "test_type", "result", "lab_name")]
    + [_codes("result", ("Positive", "Negative", "Indeterminate", "Pending")),
       "case_id IN (SELECT case_id FROM loaded_cases)"]
)
_CONTACT_PASS = " AND ".join(
    [f"{c} IS NOT NULL" for c in ("contact_id", "case_id", "contact_status")]
    + ["case_id IN (SELECT case_id FROM loaded_cases)"]
)

CONSTRAINED_LOAD_SQL = f"""
WITH loaded_cases AS (SELECT DISTINCT case_id FROM case_reports WHERE {_CASE_PASS}),
counts AS (
  SELECT 'case_reports' AS table_name, (SELECT count(*) FROM case_reports) AS rows_in,
    (SELECT count(*) FROM loaded_cases) AS rows_loaded
  UNION ALL SELECT 'lab_results', (SELECT count(*) FROM lab_results),
    (SELECT count(DISTINCT lab_id) FROM lab_results WHERE {_LAB_PASS})
  UNION ALL SELECT 'contacts', (SELECT count(*) FROM contacts),
    (SELECT count(DISTINCT contact_id) FROM contacts WHERE {_CONTACT_PASS})
  UNION ALL SELECT 'jurisdictions', (SELECT count(*) FROM jurisdictions), (SELECT count(*) FROM jurisdictions)
)
SELECT table_name, rows_in, rows_loaded, rows_in - rows_loaded AS rows_rejected FROM counts"""
