"""Cleaning rules on hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import rows as R
from pyspark.sql import functions as F

from casewatch.operators import cleaning


def test_dates_parse_strictly_and_flag_only_failed_text(spark):
    df = R.cases(spark, [
        {"case_id": "a", "report_date": "2023-01-05"},
        {"case_id": "b", "report_date": None},
        {"case_id": "c", "report_date": "junk"},
        {"case_id": "d", "report_date": "2023-02-30"},
        {"case_id": "e", "report_date": ""},
        {"case_id": "f", "report_date": " 2023-01-05"},
        {"case_id": "g", "report_date": "2023-1-5"},
        {"case_id": "h", "report_date": "01/05/2023"},
    ])
    out = {r.case_id: (r.report_date, r._date_parse_errors)
           for r in cleaning.standardize_dates(df, ["report_date"]).collect()}
    assert out["a"] == (dt.date(2023, 1, 5), 0)
    assert out["b"] == (None, 0)
    for k in "cdefgh":
        assert out[k] == (None, 1), k


def test_code_repair_is_exact_and_keeps_nulls(spark):
    df = R.cases(spark, [{"case_id": str(i), "sex": s, "hospitalized": h}
                         for i, (s, h) in enumerate([("M", "Y"), ("m", "Y "), (None, None), ("X", "yes"), ("U", "U")])])
    out = [(r.sex, r.hospitalized) for r in cleaning.repair_codes(df).orderBy("record_seq").collect()]
    assert out == [("M", "Y"), ("U", "U"), (None, None), ("U", "U"), ("U", "U")]
    again = [(r.sex, r.hospitalized) for r in cleaning.repair_codes(cleaning.repair_codes(df)).orderBy("record_seq").collect()]
    assert again == out


def test_age_group_from_truncated_age(spark):
    ages = [4.9, 5.0, 17.0, 17.9, 18.0, 64.0, 65.0, -1.0, None, 121.0]
    df = R.cases(spark, [{"case_id": str(i), "age_years": a} for i, a in enumerate(ages)]
                 + [{"case_id": "given", "age_years": 70.0, "age_group": "0-4"}])
    out = [r.age_group for r in cleaning.derive_age_group(df).orderBy("record_seq").collect()]
    assert out == ["0-4", "5-17", "5-17", "5-17", "18-49", "50-64", "65+", "0-4", None, "65+", "0-4"]


def test_iso_epi_weeks(spark):
    df = R.cases(spark, [{"case_id": str(i), "report_date": d}
                         for i, d in enumerate(["2022-01-01", "2024-12-30", "2020-12-31", None, "bad"])])
    out = [(r.epi_year, r.epi_week_num, r.epi_week_label)
           for r in cleaning.add_epi_week(df).orderBy("record_seq").collect()]
    assert out == [(2021, 52, "2021-W52"), (2025, 1, "2025-W01"), (2020, 53, "2020-W53"),
                   (None, None, None), (None, None, None)]


def test_quality_flags_order_and_empty(spark):
    df = R.cases(spark, [
        {"case_id": "all", "icu_admission": "Y", "died": "Y", "hospitalized": "N", "days_to_close": -1.0, "age_years": 121.0},
        {"case_id": "none", "icu_admission": "Y", "hospitalized": "Y"},
        {"case_id": "nullhosp", "icu_admission": "Y"},
        {"case_id": "u", "icu_admission": "Y", "hospitalized": "U", "died": "Y"},
    ])
    out = {r.case_id: r._dq_flags for r in cleaning.quality_flags(df).collect()}
    assert out["all"] == "ICU_WITHOUT_HOSP|DIED_NOT_HOSP|NEGATIVE_DAYS_TO_CLOSE|IMPLAUSIBLE_AGE"
    assert out["none"] == ""
    assert out["nullhosp"] == "ICU_WITHOUT_HOSP"
    assert out["u"] == "ICU_WITHOUT_HOSP"


def test_first_report_wins_and_null_ids_are_one_key(spark):
    df = R.cases(spark, [
        {"case_id": "a", "investigation_status": "Open"},
        {"case_id": "a", "investigation_status": "Closed"},
        {"case_id": None, "disease_name": "first null"},
        {"case_id": None, "disease_name": "second null"},
        {"case_id": "a-DUP", "investigation_status": "Open"},
        {"case_id": "A", "investigation_status": "Open"},
    ])
    df = df.unionByName(df.where(F.col("record_seq") == 1))  # the same row delivered twice
    out = cleaning.remove_duplicates(df).collect()
    got = {(r.case_id, r.record_seq) for r in out}
    assert got == {("a", 1), (None, 3), ("a-DUP", 5), ("A", 6)}
    twice = cleaning.remove_duplicates(cleaning.remove_duplicates(df)).collect()
    assert sorted(map(tuple, twice), key=str) == sorted(map(tuple, out), key=str)


def test_result_survives_repartition(spark, small_dir):
    from casewatch.sources.tables import read_table

    raw = read_table(spark, small_dir, "case_reports")
    a = cleaning.clean_cases(raw).select("case_id", "record_seq", "_dq_flags").collect()
    b = cleaning.clean_cases(raw.repartition(7, "disease_name")).select("case_id", "record_seq", "_dq_flags").collect()
    assert sorted(a, key=str) == sorted(b, key=str)


def test_near_duplicates_drop_copies_under_new_id(spark):
    base = {"disease_name": "Measles", "report_date": "2024-01-02", "age_years": 4.0, "sex": "F"}
    df = R.cases(spark, [
        {"case_id": "CASE-1", **base},
        {"case_id": "CASE-1-DUP", **base},
        {"case_id": "CASE-2", **base, "sex": "M"},
        {"case_id": "CASE-3", **base, "age_years": None},
        {"case_id": "CASE-3-DUP", **base, "age_years": None},
    ])
    kept = {r.case_id for r in cleaning.near_duplicates(df).collect()}
    assert kept == {"CASE-1", "CASE-2", "CASE-3"}
