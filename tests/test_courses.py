"""Survival curves and outbreak episodes on cases made up for the tests."""

from __future__ import annotations

import pytest
import rows as R

from casewatch.operators import cleaning, courses, quality


def test_survival_counts_open_investigations_as_at_risk(spark):
    closed = {"disease_name": "Measles", "investigation_status": "Closed", "report_date": "2024-01-01"}
    rows = [closed | {"days_to_close": 3.0}, closed | {"days_to_close": 5.0, "close_date": "2024-01-11"}]
    rows += [{"disease_name": "Measles", "investigation_status": "Open", "report_date": d} for d in ("2024-01-08", "2024-01-04", None, "never")]
    rows += [closed | {"investigation_status": "Unable to Complete", "days_to_close": 4.0}, closed | {"disease_name": None, "days_to_close": 1.0}]
    ties = [closed | {"disease_name": "Mumps", "days_to_close": d} for d in (-1.0, 2.0, 2.0, 6.0)]
    cases = cleaning.clean_cases(R.cases(spark, [r | {"case_id": str(i)} for i, r in enumerate(rows + ties)]))
    found = {(r.disease_name, r.days): (r.at_risk, r.closed_cases, r.share_open) for r in courses.time_to_close_survival(cases).collect()}
    assert found == {
        ("Measles", 3.0): (4, 1, 0.75), ("Measles", 5.0): (2, 1, 0.375),
        ("Mumps", -1.0): (4, 1, 0.75), ("Mumps", 2.0): (3, 2, pytest.approx(0.25)), ("Mumps", 6.0): (1, 1, 0.0),
    }


def test_episodes_end_after_a_gap_of_more_than_two_weeks(spark):
    case = {"disease_name": "Measles", "jurisdiction_id": "QV", "outbreak_associated": "Y", "hospitalized": "Y"}
    days = ["2024-03-30", "2024-03-01", "2024-03-15", "2024-03-15"]
    rows = [case | {"report_date": d} for d in days] + [case | {"report_date": "2024-03-20", "outbreak_associated": "N"}, case | {"report_date": "x"}]
    rows += [case | {"report_date": "2024-03-16", "jurisdiction_id": "AA", "died": "Y"}, case | {"report_date": "2024-03-15", "jurisdiction_id": "BB"}]
    cases = cleaning.clean_cases(R.cases(spark, [r | {"case_id": str(i)} for i, r in enumerate(rows)]))
    found = sorted(
        (r.jurisdiction_id, f"{r.episode_start:%m-%d}", f"{r.episode_end:%m-%d}", r.case_count, r.hospitalized_count, r.death_count, r.is_ongoing)
        for r in courses.outbreak_episodes(cases).collect()
    )
    assert found == [
        ("AA", "03-16", "03-16", 1, 1, 1, True), ("BB", "03-15", "03-15", 1, 1, 0, False),
        ("QV", "03-01", "03-15", 3, 3, 0, False), ("QV", "03-30", "03-30", 1, 1, 0, True),
    ]


def test_no_cases(spark):
    cases = cleaning.clean_cases(R.cases(spark, []))
    assert courses.time_to_close_survival(cases).count() == courses.outbreak_episodes(cases).count() == 0


def test_rows_with_missing_values_name_their_fields(spark):
    labs = R.labs(spark, [{"lab_id": "L1"}, {c: "x" for c in ("case_id", "specimen_type", "collection_date", "result_date", "test_type", "result", "pathogen_detected", "lab_name")} | {"days_to_result": 1.0}])
    first, second = quality.rows_with_missing_values(labs, "lab_id").orderBy("record_seq").collect()
    assert first.lab_id == "L1" and "result" in first.missing_fields and "lab_id" not in first.missing_fields
    assert second.missing_fields == ["lab_id"]
