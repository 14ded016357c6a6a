"""Reference SQL (DuckDB) for the version history of case reports."""

from casewatch.operators.sql_common import RAW_CASE_COLUMNS

FIELDS = [c for c in RAW_CASE_COLUMNS.split(", ") if c not in ("case_id", "received_at", "record_seq")]

CASE_VERSION_HISTORY_SQL = f"""
WITH reports AS (SELECT DISTINCT {RAW_CASE_COLUMNS} FROM case_reports WHERE case_id IS NOT NULL),
compared AS (
  SELECT *, row_number() OVER feed AS rn,
    concat_ws('|', {", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER feed THEN '{c}' END" for c in FIELDS)}) AS diff
  FROM reports WINDOW feed AS (PARTITION BY case_id ORDER BY record_seq)
)
SELECT case_id, CAST(row_number() OVER feed AS INTEGER) AS version, received_at AS valid_from,
  lead(received_at) OVER feed AS valid_to, lead(record_seq) OVER feed IS NULL AS is_current,
  CASE WHEN rn = 1 THEN '' ELSE diff END AS changed_fields, record_seq, {", ".join(FIELDS)}
FROM compared WHERE rn = 1 OR diff <> '' WINDOW feed AS (PARTITION BY case_id ORDER BY record_seq)"""
