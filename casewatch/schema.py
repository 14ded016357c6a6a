"""Declared schemas of the four raw feeds.

Every field is nullable so that validation can report violations instead of
the reader rejecting rows. Dates stay text in the raw feeds; cleaning types them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


S, D, L, T = StringType(), DoubleType(), LongType(), TimestampType()

CASE_REPORTS = _schema(
    ("case_id", S), ("disease_code", S), ("disease_name", S), ("report_date", S),
    ("onset_date", S), ("report_source", S), ("jurisdiction_id", S), ("age_years", D),
    ("age_group", S), ("sex", S), ("race_ethnicity", S), ("hospitalized", S),
    ("icu_admission", S), ("died", S), ("case_status", S), ("investigation_status", S),
    ("close_date", S), ("days_to_close", D), ("imported_flag", S),
    ("outbreak_associated", S), ("data_source", S), ("completeness_score", D),
    ("received_at", T), ("record_seq", L),
)

LAB_RESULTS = _schema(
    ("lab_id", S), ("case_id", S), ("specimen_type", S), ("collection_date", S),
    ("result_date", S), ("test_type", S), ("result", S), ("pathogen_detected", S),
    ("lab_name", S), ("days_to_result", D), ("received_at", T), ("record_seq", L),
)

CONTACTS = _schema(
    ("contact_id", S), ("case_id", S), ("contact_date", S), ("exposure_setting", S),
    ("contact_status", S), ("became_case", S), ("days_monitored", D),
    ("received_at", T), ("record_seq", L),
)

JURISDICTIONS = _schema(
    ("jurisdiction_id", S), ("jurisdiction_name", S), ("region", S),
    ("population_2022", L), ("urban_rural_class", S), ("health_department_capacity", S),
)

TABLE_SCHEMAS = {
    "case_reports": CASE_REPORTS,
    "lab_results": LAB_RESULTS,
    "contacts": CONTACTS,
    "jurisdictions": JURISDICTIONS,
}

# key column of each table
TABLE_KEYS = {
    "case_reports": "case_id",
    "lab_results": "lab_id",
    "contacts": "contact_id",
    "jurisdictions": "jurisdiction_id",
}

FACT_TABLES = ("case_reports", "lab_results", "contacts")
