"""Cleaning and derivation: deduplication, typed dates, repaired codes, age
groups, ISO epi weeks, quality flags, completeness and elapsed days.

All functions are narrow projections except the deduplications, which
shuffle once on their key. Deduplication keeps the row with the smallest
``record_seq`` (feed order) through ``row_number() == 1`` over the key; Spark
plans that as a partial ``WindowGroupLimit`` before the shuffle, so a hot key
is cut to one row per input partition before it moves.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.codes import (
    BECAME_CASE_CODES,
    LAB_RESULT_CODES,
    SEX_CODES,
    YES_NO_UNKNOWN_CODES,
)
from casewatch.functions.dates import (
    epi_week_label,
    iso_week,
    iso_week_year,
    parse_date,
    parse_failed,
)
from casewatch.functions.rates import flag

ORDER_COL = "record_seq"
CASE_DATE_COLS = ("report_date", "onset_date", "close_date")
LAB_DATE_COLS = ("collection_date", "result_date")
CONTACT_DATE_COLS = ("contact_date",)
CASE_CODE_REPAIRS = (
    ("sex", SEX_CODES, "U"),
    ("hospitalized", YES_NO_UNKNOWN_CODES, "U"),
    ("icu_admission", YES_NO_UNKNOWN_CODES, "U"),
    ("died", YES_NO_UNKNOWN_CODES, "U"),
)
# fields whose presence makes up a record's completeness
COMPLETENESS_FIELDS = (
    "disease_code", "report_date", "onset_date", "age_years",
    "sex", "hospitalized", "investigation_status", "close_date",
)
# classes that keys are dealt into to look up repeated ones
KEY_CLASSES = 1 << 23
# columns that identify or time a delivery rather than describe the case
CASE_IDENTITY_COLS = ("case_id", "received_at", "record_seq")


def first_per_key(df: DataFrame, key: str | Sequence[str], order: str = ORDER_COL) -> DataFrame:
    """One row per key value (null is one key): the row with the smallest ``order``.

    Rows that tie on ``order`` are identical copies, so the survivor is unique.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def key_class(key: str | Column) -> Column:
    """One of a bounded number of classes; equal keys (null is one key) are in the same."""
    return F.pmod(F.hash(key), F.lit(KEY_CLASSES))


def rows_near_repeated_keys(df: DataFrame, key: str, repeated: DataFrame, how: str = "left_semi") -> DataFrame:
    """All rows whose key is in ``repeated`` and a few others, found without moving any row.

    Tasks hold the classes of the repeated keys, at most ``KEY_CLASSES`` numbers.
    With ``how="left_anti"`` the other rows, whose keys are surely not repeated.
    """
    classes = repeated.select(key_class(key).alias("_class")).distinct()
    return df.join(F.broadcast(classes), key_class(df[key]) == classes["_class"], how)


def first_per_known_key(df: DataFrame, key: str, repeated: DataFrame | None) -> DataFrame:
    """:func:`first_per_key` of a table whose repeated keys are stored already: only rows that may share a key move."""
    if repeated is None:
        return first_per_key(df, key)
    alone = rows_near_repeated_keys(df, key, repeated, "left_anti")
    return alone.unionByName(first_per_key(rows_near_repeated_keys(df, key, repeated), key))


def remove_duplicates(df: DataFrame, key: str = "case_id", order: str = ORDER_COL) -> DataFrame:
    """Keep the first report of each key, in feed order."""
    return first_per_key(df, key, order)


def standardize_dates(
    df: DataFrame, date_cols: Iterable[str], flag_col: str = "_date_parse_errors"
) -> DataFrame:
    """Parse text dates strictly; add a 0/1 flag for non-null text that failed.

    Columns absent from ``df`` are skipped. A null input is not an error.
    """
    cols = [c for c in date_cols if c in df.columns]
    failed = F.lit(False)
    for c in cols:
        failed = failed | parse_failed(c)
    return df.withColumns({c: parse_date(c) for c in cols} | {flag_col: flag(failed)})


def standardize_codes(df: DataFrame, column: str, valid: Iterable[str], replacement: str = "Unknown") -> DataFrame:
    """Replace non-null values outside ``valid`` by ``replacement``. Exact match; nulls stay."""
    if column not in df.columns:
        return df
    c = F.col(column)
    return df.withColumn(column, F.when(c.isNull() | c.isin(list(valid)), c).otherwise(F.lit(replacement)))


def repair_codes(df: DataFrame, repairs=CASE_CODE_REPAIRS) -> DataFrame:
    """Apply several code repairs in one projection."""
    present = [(c, v, r) for c, v, r in repairs if c in df.columns]
    return df.withColumns(
        {c: F.when(F.col(c).isNull() | F.col(c).isin(list(v)), F.col(c)).otherwise(F.lit(r)) for c, v, r in present}
    )


def age_group_of(age: Column) -> Column:
    """Age group from age in years truncated toward zero.

    ``trunc(age) <= k`` is ``age < k + 1`` for every k >= 0, so the bands
    compare the double directly and never overflow a cast.
    """
    return (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when(age < 5, "0-4")
        .when(age < 18, "5-17")
        .when(age < 50, "18-49")
        .when(age < 65, "50-64")
        .otherwise("65+")
    )


def derive_age_group(df: DataFrame) -> DataFrame:
    """Fill a null ``age_group`` from ``age_years``; a given group always wins."""
    if "age_group" not in df.columns or "age_years" not in df.columns:
        return df
    return df.withColumn("age_group", F.coalesce(F.col("age_group"), age_group_of(F.col("age_years"))))


def add_epi_week(df: DataFrame, date_col: str = "report_date") -> DataFrame:
    """ISO ``epi_year``, ``epi_week_num`` and ``epi_week_label`` of a date column."""
    d = F.col(date_col)
    if dict(df.dtypes)[date_col] != "date":
        d = parse_date(d)
    year, week = iso_week_year(d), iso_week(d)
    return df.withColumns(
        {"epi_year": year, "epi_week_num": week, "epi_week_label": epi_week_label(year, week)}
    )


def quality_flag_names() -> list[tuple[str, Column]]:
    """The four quality rules in reporting order."""
    hosp, icu, died = F.col("hospitalized"), F.col("icu_admission"), F.col("died")
    return [
        ("ICU_WITHOUT_HOSP", (icu == "Y") & ~F.coalesce(hosp == "Y", F.lit(False))),
        ("DIED_NOT_HOSP", (died == "Y") & (hosp == "N")),
        ("NEGATIVE_DAYS_TO_CLOSE", F.col("days_to_close") < 0),
        ("IMPLAUSIBLE_AGE", F.col("age_years") > 120),
    ]


def quality_flags(df: DataFrame, flag_col: str = "_dq_flags") -> DataFrame:
    """Pipe-joined names of the rules a row breaks; ``''`` when none.

    ``concat_ws`` skips the nulls that unmatched ``when`` branches produce.
    """
    parts = [F.when(cond, F.lit(name)) for name, cond in quality_flag_names()]
    return df.withColumn(flag_col, F.concat_ws("|", *parts))


def clean_cases(cases: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """First report per case, typed dates, repaired codes, age group, ISO week, flags.

    ``case_status`` is not repaired. One shuffle (the deduplication); where the
    repeated case ids are given as a stored table, ``repeated``, only of their rows.
    """
    return tidy_case_rows(first_per_known_key(cases, "case_id", repeated))


def tidy_case_rows(reports: DataFrame) -> DataFrame:
    """The row-by-row part of case cleaning (no deduplication): typed dates,
    repaired codes, age group, ISO week and quality flags. Narrow projections
    only, so it also runs on a stream."""
    out = standardize_dates(reports, CASE_DATE_COLS)
    out = repair_codes(out, CASE_CODE_REPAIRS)
    out = derive_age_group(out)
    out = add_epi_week(out, "report_date")
    return quality_flags(out)


def clean_lab_results(labs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """First message per test, typed dates, results outside the set become Indeterminate."""
    out = first_per_known_key(labs, "lab_id", repeated)
    out = standardize_dates(out, LAB_DATE_COLS)
    return standardize_codes(out, "result", LAB_RESULT_CODES, "Indeterminate")


def clean_contacts(contacts: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """First message per contact, typed date, outcomes outside the set become Unknown."""
    out = first_per_known_key(contacts, "contact_id", repeated)
    out = standardize_dates(out, CONTACT_DATE_COLS)
    return standardize_codes(out, "became_case", BECAME_CASE_CODES, "Unknown")


def record_completeness(cases: DataFrame, fields: Sequence[str] = COMPLETENESS_FIELDS) -> DataFrame:
    """Per case, the percentage of key fields that are present, 1 decimal."""
    present = sum((F.col(c).isNotNull().cast("int") for c in fields), F.lit(0))
    return cases.select(
        "case_id", F.round(present * F.lit(100.0) / F.lit(len(fields)), 1).alias("completeness_pct")
    )


def elapsed_days(cases: DataFrame, labs: DataFrame) -> DataFrame:
    """Days from report to close per case and from collection to result per test."""
    case_days = cases.select(
        F.lit("case").alias("source"),
        F.col("case_id").alias("record_id"),
        F.date_diff("close_date", "report_date").alias("days"),
    )
    lab_days = labs.select(
        F.lit("lab").alias("source"),
        F.col("lab_id").alias("record_id"),
        F.date_diff("result_date", "collection_date").alias("days"),
    )
    return case_days.unionByName(lab_days)


def near_duplicates(cases: DataFrame, identity_cols: Sequence[str] = CASE_IDENTITY_COLS) -> DataFrame:
    """Drop reports that repeat another report's content under a different id.

    Input: one row per case id. Rows equal on every column except the
    identity columns (null equal to null, text exact) form a group; the one
    with the smallest ``record_seq`` is kept.
    """
    compare = [c for c in cases.columns if c not in identity_cols]
    return first_per_key(cases, compare)
