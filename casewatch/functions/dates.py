"""Date parsing and ISO epidemiological weeks.

Feeds deliver dates as text. Only exact ``yyyy-MM-dd`` text naming a real
calendar day is a date; anything else (other layouts, blanks, ``''``,
``2023-02-30``) becomes null. ``try_to_date`` keeps this inside whole-stage
codegen and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Strict ``yyyy-MM-dd`` parse; null for anything that is not a real day."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_failed(raw: str | Column) -> Column:
    """True when the text is non-null but does not parse as a date."""
    raw = _col(raw)
    return raw.isNotNull() & parse_date(raw).isNull()


def iso_week_year(d: str | Column) -> Column:
    """ISO 8601 week-numbering year of a date column, as int."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d: str | Column) -> Column:
    """ISO 8601 week number (1-53, weeks start on Monday)."""
    return F.weekofyear(_col(d)).cast("int")


def epi_week_label(year: str | Column, week: str | Column) -> Column:
    """``2022-W04``; null when either part is null (``concat`` propagates nulls)."""
    return F.concat(
        _col(year).cast("string"), F.lit("-W"), F.lpad(_col(week).cast("string"), 2, "0")
    )
