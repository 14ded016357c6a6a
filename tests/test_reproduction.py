"""Reproduction numbers of chains made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
import rows as R

from casewatch.operators import cleaning, reproduction


def doubling(spark, n_weeks=6, **extra):
    """Each case leads to two others a week later."""
    rows, pairs = [], []
    for week in range(n_weeks):
        for i in range(2**week):
            day = dt.date(2023, 12, 13) + dt.timedelta(weeks=week)
            rows.append({"case_id": f"{week}-{i}", "disease_name": "Measles", "report_date": f"{day}"} | extra)
            pairs += [(f"{week - 1}-{i // 2}", f"{week}-{i}")] if week else []
    return rows, pairs


def estimate(spark, rows, pairs):
    cases = cleaning.clean_cases(R.cases(spark, rows))
    intervals = reproduction.serial_intervals(cases, spark.createDataFrame(pairs, "a string, b string"))
    return {(r.disease_name, r.epi_year, r.epi_week_num): r for r in reproduction.reproduction_number(cases, intervals).collect()}


def test_known_rate_is_recovered(spark):
    found = estimate(spark, *doubling(spark))
    weeks = [("Measles", 2023, w) for w in (50, 51, 52)] + [("Measles", 2024, w) for w in (1, 2, 3)]
    assert sorted(found) == weeks
    assert [found[w].case_count for w in weeks] == [1, 2, 4, 8, 16, 32]
    assert [found[w].infectious_pressure for w in weeks] == pytest.approx([0, 1, 2, 4, 8, 16])
    assert [found[w].reproduction_number for w in weeks] == [None] + [pytest.approx(2.0)] * 5


def test_imported_cases_infect_but_were_not_infected_here(spark):
    rows, pairs = doubling(spark, 2)
    rows[1]["imported_flag"] = "Y"
    last = estimate(spark, rows, pairs)["Measles", 2023, 51]
    assert (last.case_count, last.local_cases, last.reproduction_number) == (2, 1, 1.0)


def test_gaps_other_diseases_and_intervals_of_no_day(spark):
    case = {"disease_name": "Measles"}
    rows = [case | {"case_id": "a", "report_date": "2024-01-01"}, case | {"case_id": "b", "report_date": "2024-01-22"}]
    rows += [case | {"case_id": "c", "report_date": "2024-01-01"}, {"case_id": "d", "disease_name": "Mumps", "report_date": "2024-01-05"}, case | {"case_id": "e"}]
    found = estimate(spark, rows, [("a", "b"), ("a", "c"), ("b", "a"), ("a", "d"), ("a", "e")])
    assert [(k[2], r.case_count, r.infectious_pressure) for k, r in sorted(found.items())] == [(1, 2, 0), (2, 0, 0), (3, 0, 0), (4, 1, 2)]
    assert estimate(spark, rows, []) == {}
