"""Validation of raw feeds: missingness, duplicate keys, orphans, invalid
codes, date order, conditional rules and declared constraints.

Row-level rules of one table are fused into a single aggregate so that the
table is scanned once per report. Key checks aggregate the keys first
(partial aggregation, safe for a hot key) and join back only what they must.
Joins to a parent use exact equality: a null child key never matches and is
an orphan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions.codes import (
    CASE_CODE_RULES,
    CASE_STATUS_CODES,
    LAB_CODE_RULES,
    LAB_RESULT_CODES,
    SEX_CODES,
    YES_NO_UNKNOWN_CODES,
)
from casewatch.functions.dates import parse_date
from casewatch.functions.rates import flag, pct
from casewatch.operators.cleaning import first_per_key, rows_near_repeated_keys

STATUS_ALERT = "ALERT — >20% missing"
STATUS_WARNING = "WARNING — >10% missing"
STATUS_OK = "OK"
KEY_FIELDS = ("disease_code", "report_date", "onset_date", "age_years", "sex", "hospitalized", "investigation_status")
OVERVIEW_FIELDS = (
    ("report_date", "report_date"), ("onset_date", "onset_date"), ("age", "age_years"), ("sex", "sex"),
    ("race", "race_ethnicity"), ("hosp", "hospitalized"), ("died", "died"),
)
# codes checked on the rows of invalid_code_rows
ROW_CODE_RULES = (
    ("sex", SEX_CODES), ("hospitalized", YES_NO_UNKNOWN_CODES), ("icu_admission", YES_NO_UNKNOWN_CODES),
    ("died", YES_NO_UNKNOWN_CODES), ("case_status", CASE_STATUS_CODES),
)


def invalid(column: str, valid: Sequence[str]) -> Column:
    """Non-null and outside the allowed set (exact match); null is valid."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(list(valid))


def _null_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row: ``_total`` and the null count of each field, in one scan."""
    return df.agg(F.count("*").alias("_total"), *[F.count_if(F.col(c).isNull()).alias(c) for c in fields])


def missing_status(pct_missing: Column) -> Column:
    return F.when(pct_missing > 20, STATUS_ALERT).when(pct_missing > 10, STATUS_WARNING).otherwise(STATUS_OK)


def column_missingness(df: DataFrame, table_name: str, skip_prefix: str = "_") -> DataFrame:
    """Per column (not starting with ``skip_prefix``): totals, nulls, percentages, status."""
    fields = [c for c in df.columns if not c.startswith(skip_prefix)]
    long = _null_counts(df, fields).unpivot(["_total"], fields, "field", "missing_count")
    pm = pct("missing_count", "_total")
    return long.select(
        F.lit(table_name).alias("table"),
        "field",
        F.col("_total").alias("total_records"),
        "missing_count",
        pm.alias("pct_missing"),
        pct(F.col("_total") - F.col("missing_count"), F.col("_total")).alias("completeness_pct"),
        missing_status(pm).alias("status"),
    )


def missingness_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missingness of every column of each given table, highest share first."""
    parts = [column_missingness(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.desc_nulls_last("pct_missing"), "table", "field")


def key_field_missingness(cases: DataFrame, fields: Sequence[str] = KEY_FIELDS) -> DataFrame:
    """Nulls of the key case fields with a warning above 10 percent."""
    long = _null_counts(cases, fields).unpivot(["_total"], list(fields), "field", "missing_count")
    pm = pct("missing_count", "_total")
    return long.select("field", "missing_count", pm.alias("pct_missing"), F.coalesce(pm > 10, F.lit(False)).alias("warning"))


def completeness_overview(cases: DataFrame) -> DataFrame:
    """One row: the share of reports missing each of seven fields."""
    n = F.count("*")
    return cases.agg(
        n.alias("total_records"),
        *[pct(F.count_if(F.col(c).isNull()), n).alias(f"pct_missing_{label}") for label, c in OVERVIEW_FIELDS],
    )


def duplicate_key_counts(df: DataFrame, key: str = "case_id") -> DataFrame:
    """Key values (null is one value) that occur in more than one row, with their count."""
    return df.groupBy(key).agg(F.count("*").alias("dupe_count")).where(F.col("dupe_count") > 1)


def duplicate_rows(df: DataFrame, key: str = "case_id", repeated: DataFrame | None = None) -> DataFrame:
    """Every row whose key occurs at least twice (null keys equal), first occurrence included.

    The repeated keys are found by a partial aggregate and matched back with a
    null-safe semi join, instead of a window that would gather a hot key's rows
    in one task. Where they are given as a stored table, ``repeated``, only rows
    that may have such a key move, and adaptive execution can split a hot key.
    """
    dup_keys = (duplicate_key_counts(df, key) if repeated is None else repeated).select(F.col(key).alias("_k"))
    if repeated is not None:
        df = rows_near_repeated_keys(df, key, repeated)
    return df.join(dup_keys, df[key].eqNullSafe(dup_keys["_k"]), "left_semi")


def parent_keys(parent: DataFrame, key: str) -> DataFrame:
    """Non-null parent key values, repeats included: an aggregate right under a join would keep
    adaptive execution from splitting a parent with very many children."""
    return parent.select(F.col(key).alias("_pk")).where(F.col("_pk").isNotNull())


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key matches no parent key exactly; null child keys included."""
    keys = parent_keys(parent, parent_key)
    return child.join(keys, child[child_key] == keys["_pk"], "left_anti")


def orphan_rows(cases: DataFrame, labs: DataFrame, contacts: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Labs and contacts without a case, cases without a jurisdiction."""
    def shape(df, table, id_col, key_col):
        return df.select(
            F.lit(table).alias("child_table"), F.col(id_col).alias("child_id"), "record_seq",
            F.col(key_col).alias("missing_key"),
        )

    return (
        shape(orphans(labs, "case_id", cases, "case_id"), "lab_results", "lab_id", "case_id")
        .unionByName(shape(orphans(contacts, "case_id", cases, "case_id"), "contacts", "contact_id", "case_id"))
        .unionByName(
            shape(
                orphans(cases, "jurisdiction_id", jurisdictions, "jurisdiction_id"),
                "case_reports", "case_id", "jurisdiction_id",
            )
        )
    )


def orphan_counts(labs: DataFrame, cases: DataFrame) -> DataFrame:
    """Lab rows per case id that is absent from the case feed (null ids one group)."""
    return orphans(labs, "case_id", cases, "case_id").groupBy("case_id").agg(
        F.count("*").alias("orphaned_lab_records")
    )


def invalid_code_counts(cases: DataFrame, labs: DataFrame) -> DataFrame:
    """Non-null values outside their code sets, per table and field (zeros included)."""
    def counts(df, table, rules):
        fields = [f for f, _ in rules]
        row = df.agg(*[F.count_if(invalid(f, v)).alias(f) for f, v in rules])
        return row.unpivot([], fields, "field", "invalid_count").select(
            F.lit(table).alias("table_name"), "field", "invalid_count"
        )

    return counts(cases, "case_reports", CASE_CODE_RULES).unionByName(counts(labs, "lab_results", LAB_CODE_RULES))


def invalid_code_rows(cases: DataFrame, rules=ROW_CODE_RULES, ids: Sequence[str] = ("case_id",)) -> DataFrame:
    """Reports with an invalid value in a field of ``rules``; by default sex, clinical flags and case status."""
    bad = F.lit(False)
    for f, v in rules:
        bad = bad | invalid(f, v)
    return cases.where(bad).select(*ids, *[f for f, _ in rules])


def date_order_violations(cases: DataFrame, labs: DataFrame) -> DataFrame:
    """Rows whose earlier date is strictly after the later one; both dates must be valid."""
    def check(df, table, id_col, earlier, later):
        e, l_ = parse_date(earlier), parse_date(later)
        return df.where(e > l_).select(
            F.lit(table).alias("source_table"), F.col(id_col).alias("record_id"), "record_seq",
            e.alias("earlier_date"), l_.alias("later_date"),
        )

    return check(cases, "case_reports", "case_id", "onset_date", "report_date").unionByName(
        check(labs, "lab_results", "lab_id", "collection_date", "result_date")
    )


def onset_after_report() -> Column:
    return parse_date("onset_date") > parse_date("report_date")


def date_order_flag(cases: DataFrame) -> DataFrame:
    """0/1 ``_date_logic_error`` per deduplicated case: onset strictly after report."""
    return flag_date_order(first_per_key(cases, "case_id"))


def flag_date_order(first_reports: DataFrame) -> DataFrame:
    """:func:`date_order_flag` of reports that are already deduplicated."""
    return first_reports.select("case_id", "record_seq", flag(onset_after_report()).alias("_date_logic_error"))


def icu_not_hospitalized() -> Column:
    """ICU exactly 'Y' while hospitalized is anything but exactly 'Y' (null included)."""
    return (F.col("icu_admission") == "Y") & ~F.col("hospitalized").eqNullSafe("Y")


def conditional_violations(cases: DataFrame) -> DataFrame:
    """Reports with ICU admission while hospitalization is not Y."""
    return cases.where(icu_not_hospitalized()).select("case_id", "record_seq", "hospitalized", "icu_admission")


def icu_without_hospitalization(cases: DataFrame) -> DataFrame:
    """Reports with ICU 'Y' while hospitalized is exactly 'N' or missing ('U' does not count)."""
    hosp = F.col("hospitalized")
    return cases.where((F.col("icu_admission") == "Y") & (hosp.isNull() | (hosp == "N"))).select(
        "case_id", "hospitalized", "icu_admission"
    )


def _check_rows(row: DataFrame, table: str, checks: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row aggregate into (table_name, check_name, field, violations) rows."""
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(check).alias("check_name"), F.lit(field).alias("field"), F.col(alias).alias("violations"))
                    for check, field, alias in checks
                ]
            )
        ).alias("_c")
    ).select(F.lit(table).alias("table_name"), "_c.check_name", "_c.field", "_c.violations")


def _row_rules(df: DataFrame, table: str, code_rules, date_rule=None, conditional=False) -> DataFrame:
    """All row-level checks of one table fused into one aggregate."""
    aggs, checks = [], []
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_m{i}"))
        checks.append(("missing", c, f"_m{i}"))
    for i, (f, v) in enumerate(code_rules):
        aggs.append(F.count_if(invalid(f, v)).alias(f"_v{i}"))
        checks.append(("invalid_code", f, f"_v{i}"))
    if date_rule:
        field, cond = date_rule
        aggs.append(F.count_if(cond).alias("_d"))
        checks.append(("date_order", field, "_d"))
    if conditional:
        aggs.append(F.count_if(icu_not_hospitalized()).alias("_x"))
        checks.append(("conditional", "icu_admission", "_x"))
    return _check_rows(df.agg(*aggs), table, checks)


def duplicate_key_rows(df: DataFrame, table: str, key: str, repeated: DataFrame | None = None) -> DataFrame:
    """Number of rows whose key occurs twice or more (null keys equal)."""
    per_key = duplicate_key_counts(df, key) if repeated is None else repeated
    return per_key.agg(F.coalesce(F.sum("dupe_count"), F.lit(0).cast("bigint")).alias("_d")).select(
        F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("check_name"), F.lit(key).alias("field"),
        F.col("_d").alias("violations"),
    )


def _orphan_count(child, table, key, parent, parent_key, found=None) -> DataFrame:
    lost = orphans(child, key, parent, parent_key) if found is None else found.where(F.col("child_table") == table)
    return lost.agg(F.count("*").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("orphan").alias("check_name"), F.lit(key).alias("field"), "violations"
    )


def validation_suite(
    cases: DataFrame, labs: DataFrame, contacts: DataFrame, jurisdictions: DataFrame,
    repeated: Mapping[str, DataFrame] | None = None, orphaned: DataFrame | None = None,
) -> DataFrame:
    """Every raw-data check as one count per (table, check, field), zeros included.

    Where the tables' :func:`duplicate_key_counts` and the :func:`orphan_rows`
    are stored already, they are counted instead of being searched for again.
    """
    known = repeated or {}
    parts = [
        _row_rules(cases, "case_reports", CASE_CODE_RULES, ("onset_date", onset_after_report()), conditional=True),
        _row_rules(
            labs, "lab_results", LAB_CODE_RULES,
            ("collection_date", parse_date("collection_date") > parse_date("result_date")),
        ),
        _row_rules(contacts, "contacts", ()),
        duplicate_key_rows(cases, "case_reports", "case_id", known.get("case_reports")),
        duplicate_key_rows(labs, "lab_results", "lab_id", known.get("lab_results")),
        duplicate_key_rows(contacts, "contacts", "contact_id", known.get("contacts")),
        _orphan_count(labs, "lab_results", "case_id", cases, "case_id", orphaned),
        _orphan_count(contacts, "contacts", "case_id", cases, "case_id", orphaned),
        _orphan_count(cases, "case_reports", "jurisdiction_id", jurisdictions, "jurisdiction_id", orphaned),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_with_missing_values(df: DataFrame, key: str) -> DataFrame:
    """Key, place in the feed and names of the missing fields of every row that lacks any."""
    fields = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns]))
    return df.select(key, "record_seq", fields.alias("missing_fields")).where(F.size("missing_fields") > 0)


def validation_details(
    cases: DataFrame, labs: DataFrame, contacts: DataFrame, jurisdictions: DataFrame,
    repeated: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Lazy detail rows behind the failed checks, one frame per check; ``repeated`` as in :func:`validation_suite`."""
    known = repeated or {}
    return {
        "missing_case_values": rows_with_missing_values(cases, "case_id"),
        "missing_lab_values": rows_with_missing_values(labs, "lab_id"),
        "missing_contact_values": rows_with_missing_values(contacts, "contact_id"),
        "duplicate_case_rows": duplicate_rows(cases, "case_id", known.get("case_reports")),
        "duplicate_lab_rows": duplicate_rows(labs, "lab_id", known.get("lab_results")),
        "duplicate_contact_rows": duplicate_rows(contacts, "contact_id", known.get("contacts")),
        "orphan_rows": orphan_rows(cases, labs, contacts, jurisdictions),
        "invalid_code_rows": invalid_code_rows(cases, CASE_CODE_RULES, ("case_id", "record_seq")),
        "invalid_lab_results": labs.where(invalid("result", LAB_RESULT_CODES)),
        "date_order_violations": date_order_violations(cases, labs),
        "conditional_violations": conditional_violations(cases),
    }


# declared constraints of the four tables
NOT_NULL_RULES = {
    "case_reports": ("disease_code", "disease_name", "report_source", "jurisdiction_id", "case_status",
                     "investigation_status", "data_source"),
    "lab_results": ("case_id", "specimen_type", "test_type", "result", "lab_name"),
    "contacts": ("case_id", "contact_status"),
    "jurisdictions": ("jurisdiction_name", "region", "population_2022", "urban_rural_class",
                      "health_department_capacity"),
}
CHECK_RULES = {
    "case_reports": (("sex", SEX_CODES), ("hospitalized", YES_NO_UNKNOWN_CODES),
                     ("icu_admission", YES_NO_UNKNOWN_CODES), ("died", YES_NO_UNKNOWN_CODES),
                     ("case_status", CASE_STATUS_CODES)),
    "lab_results": (("result", LAB_RESULT_CODES),),
}
SCORE_RANGE = (0.0, 100.0)


def check_failed(column: str, rule) -> Column:
    """A CHECK constraint fails on a non-null value outside its set or range; null passes."""
    if column == "completeness_score":
        lo, hi = rule
        c = F.col(column)
        return c.isNotNull() & ~c.between(lo, hi)
    return invalid(column, rule)


def constraint_audit(cases: DataFrame, labs: DataFrame, contacts: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Rows that would violate each declared constraint (32 rules, zeros included).

    primary_key: null keys plus every row after the first of its key, i.e.
    rows minus distinct non-null keys. foreign_key: non-null lab and contact
    case ids absent from the case feed.
    """
    tables = {"case_reports": cases, "lab_results": labs, "contacts": contacts, "jurisdictions": jurisdictions}
    keys = {"case_reports": "case_id", "lab_results": "lab_id", "contacts": "contact_id", "jurisdictions": "jurisdiction_id"}
    parts = []
    for name, df in tables.items():
        key = keys[name]
        aggs = [(F.count("*") - F.count_distinct(key)).alias("_pk")]
        checks = [("primary_key", key, "_pk")]
        for i, c in enumerate(NOT_NULL_RULES[name]):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_nn{i}"))
            checks.append(("not_null", c, f"_nn{i}"))
        rules = list(CHECK_RULES.get(name, ()))
        if name == "case_reports":
            rules.append(("completeness_score", SCORE_RANGE))
        for i, (c, rule) in enumerate(rules):
            aggs.append(F.count_if(check_failed(c, rule)).alias(f"_ck{i}"))
            checks.append(("check", c, f"_ck{i}"))
        parts.append(_check_rows(df.agg(*aggs), name, checks))
    for name, df in (("lab_results", labs), ("contacts", contacts)):
        fk = orphans(df.where(F.col("case_id").isNotNull()), "case_id", cases, "case_id")
        parts.append(
            fk.agg(F.count("*").alias("violations")).select(
                F.lit(name).alias("table_name"), F.lit("foreign_key").alias("check_name"),
                F.lit("case_id").alias("field"), "violations",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("check_name").alias("rule"), F.col("field").alias("column_name"), "violations")


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each table, repeats included."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(n).alias("tbl"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
