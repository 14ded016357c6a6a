"""The constrained load and the details behind failed checks, on rows made up for the tests."""

from __future__ import annotations

import rows as R

from casewatch.operators import cleaning, loading, quality
from casewatch.plans import jobs

CASE = {
    "disease_code": "MEA", "disease_name": "Measles", "report_source": "Unknown", "jurisdiction_id": "QV",
    "case_status": "Confirmed", "investigation_status": "Open", "data_source": "Lab Feed",
}
LAB = {"specimen_type": "Serum", "test_type": "PCR", "result": "Positive", "lab_name": "North"}


def _split(classified, key, folder):
    classified.write.parquet(folder)
    loaded, rejected = loading.split_classified(classified.sparkSession.read.parquet(folder), key)
    return loaded, sorted((r["record_seq"], r[loading.RULE_COL]) for r in rejected.collect())


def test_first_passing_row_of_a_key_loads(spark, tmp_path):
    df = R.cases(spark, [
        {**CASE, "case_id": None},                         # 1: no key
        {**CASE, "case_id": "A"},                          # 2: loads
        {**CASE, "case_id": "A"},                          # 3: repeat of A
        {**CASE, "case_id": "A", "record_seq": 2, "received_at": R.T0},  # copy of row 2
        {**CASE, "case_id": "B", "disease_code": None},    # 5: lacks a required field
        {**CASE, "case_id": "B"},                          # 6: later row that passes
        {**CASE, "case_id": "C", "completeness_score": 120.0},  # 7: out of range
    ])
    loaded, rejected = _split(loading.classify(df, "case_reports", "case_id"), "case_id", str(tmp_path / "t"))
    assert sorted((r.case_id, r.record_seq) for r in loaded.collect()) == [("A", 2), ("B", 6)]
    assert rejected == [
        (1, "primary_key"), (2, "primary_key"), (3, "primary_key"), (5, "not_null:disease_code"), (7, "check:completeness_score"),
    ]


def test_children_need_a_loaded_parent(spark, tmp_path):
    parents = spark.createDataFrame([("A",)], "case_id string")
    df = R.labs(spark, [{**LAB, "lab_id": "1", "case_id": "A"}, {**LAB, "lab_id": "2", "case_id": "X"}, {**LAB, "lab_id": "3"}])
    loaded, rejected = _split(loading.classify(df, "lab_results", "lab_id", parents), "lab_id", str(tmp_path / "t"))
    assert [r.lab_id for r in loaded.collect()] == ["1"]
    assert rejected == [(2, "foreign_key:case_id"), (3, "not_null:case_id")]


def test_details_keep_rows_with_any_invalid_code(spark):
    df = R.cases(spark, [{**CASE, "case_id": "A"}, {**CASE, "case_id": "B", "investigation_status": "Pending"}])
    details = quality.validation_details(df, R.labs(spark, []), R.contacts(spark, []), R.jurisdictions(spark, []))
    assert [(r.case_id, r.record_seq) for r in details["invalid_code_rows"].collect()] == [("B", 2)]


def test_only_keys_with_several_passing_rows_are_searched_for_copies(spark):
    df = R.cases(spark, [{**CASE, "case_id": "A"}, {**CASE, "case_id": "B"}, {**CASE, "case_id": "B"}])
    marked = loading.classify(df, "case_reports", "case_id")
    assert {(r.case_id, r[loading.SEVERAL_COL]) for r in marked.collect()} == {("A", False), ("B", True)}


def _feeds(spark):
    cases = R.cases(spark, [{**CASE, "case_id": k, "sex": s} for k, s in (("A", "F"), ("A", "M"), ("B", "F"), (None, "F"), (None, "M"))])
    labs = R.labs(spark, [{**LAB, "lab_id": k, "case_id": c} for k, c in (("1", "A"), ("1", "X"), ("2", None))])
    contacts = R.contacts(spark, [{"contact_id": k, "case_id": c} for k, c in (("1", "B"), ("2", "Y"), ("2", "A"))])
    return {"case_reports": cases, "lab_results": labs, "contacts": contacts, "jurisdictions": R.jurisdictions(spark, [])}


def test_validation_moves_only_rows_that_may_share_a_key(spark, tmp_path):
    tables = _feeds(spark)
    repeated = jobs.repeated_keys(spark, tables)
    counts = jobs.write_validation(spark, tables, repeated, str(tmp_path), "counts")
    plain = quality.validation_suite(*tables.values())
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, plain.collect()))
    stored = spark.read.parquet(str(tmp_path / "details" / "duplicate_case_rows"))
    assert sorted(r.record_seq for r in stored.collect()) == [1, 2, 4, 5]
    near = cleaning.rows_near_repeated_keys(tables["case_reports"], "case_id", repeated["case_reports"])
    assert sorted(r.record_seq for r in near.collect()) == [1, 2, 4, 5]


def test_cleaning_with_known_repeats_gives_the_same_rows(spark):
    tables = _feeds(spark)
    repeated = jobs.repeated_keys(spark, tables)
    for name, clean in (("case_reports", cleaning.clean_cases), ("lab_results", cleaning.clean_lab_results), ("contacts", cleaning.clean_contacts)):
        found, plain = clean(tables[name], repeated[name]), clean(tables[name])
        assert found.columns == plain.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))
