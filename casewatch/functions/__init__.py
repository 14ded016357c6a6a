"""Column expressions shared by the operators: dates, rates, code sets."""

from casewatch.functions.codes import (
    BECAME_CASE_CODES,
    CASE_STATUS_CODES,
    INVESTIGATION_STATUS_CODES,
    LAB_RESULT_CODES,
    SEX_CODES,
    YES_NO_CODES,
    YES_NO_UNKNOWN_CODES,
)
from casewatch.functions.dates import epi_week_label, iso_week, iso_week_year, parse_date
from casewatch.functions.rates import pct, round_half_up

__all__ = [
    "BECAME_CASE_CODES",
    "CASE_STATUS_CODES",
    "INVESTIGATION_STATUS_CODES",
    "LAB_RESULT_CODES",
    "SEX_CODES",
    "YES_NO_CODES",
    "YES_NO_UNKNOWN_CODES",
    "epi_week_label",
    "iso_week",
    "iso_week_year",
    "parse_date",
    "pct",
    "round_half_up",
]
