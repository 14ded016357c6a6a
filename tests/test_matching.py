"""Probable matches among reports made up for the tests; the typing errors are deliberate."""

from __future__ import annotations

import random

import pytest
import rows as R

from casewatch.operators import matching

REPORT = {
    "disease_name": "Measles", "report_date": "2024-03-05", "onset_date": "2024-03-01", "close_date": "2024-04-01",
    "jurisdiction_id": "QV", "age_years": 34.0, "sex": "F", "race_ethnicity": "Hispanic", "data_source": "Lab Feed",
}


def candidates(spark, *changes):
    reports = R.cases(spark, [REPORT | c | {"case_id": chr(97 + i)} for i, c in enumerate(changes)])
    return sorted(tuple(r) for r in matching.candidate_pairs(reports).collect())


def test_candidates_differ_in_at_most_two_typed_columns(spark):
    assert candidates(spark, {}, {}) == [("a", "b")]
    assert candidates(spark, {"sex": "M", "age_years": 35.0}, {}) == [("a", "b")]
    assert candidates(spark, {"sex": None, "onset_date": None}, {}) == [("a", "b")]
    assert candidates(spark, {"sex": "M", "age_years": 35.0, "onset_date": None}, {}) == []
    assert candidates(spark, {"data_source": "Manual Entry"}, {}) == []
    assert candidates(spark, {"sex": "M", "age_years": 35.0}, {}, {"onset_date": None}) == [("a", "b"), ("b", "c")]
    assert candidates(spark) == []


@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [("2024-03-05", "2024-03-06", "~"), ("2024-03-05", "2024-04-06", "!"), ("M", "F", "~"), ("ab", "abc", "!"), ("x", "x", "="), (None, None, "?"), (None, "x", "!"), ("ab", "ba", "!")],
)
def test_outcomes(spark, a, b, expected):
    pair = spark.createDataFrame([(a, b)], "a string, b string")
    assert pair.select(matching.outcome(pair["a"], pair["b"])).first()[0] == expected


@pytest.mark.parametrize("others", [0, 60, 600])
def test_typing_errors_are_told_from_other_cases(spark, tmp_path, others):
    """Each case comes twice with two wrong digits; other cases agree in all but two dates."""
    draw = random.Random(others)

    def day():
        return f"20{draw.randint(10, 24)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}"

    def wrong(text):
        place = draw.choice([i for i, c in enumerate(text) if c.isdigit()])
        return text[:place] + str((int(text[place]) + draw.randint(1, 9)) % 10) + text[place + 1 :]

    rows, true = [], set()
    for i in range(200):
        case = REPORT | {"report_date": day(), "onset_date": day(), "close_date": day(), "completeness_score": float(i)}
        rows += [case | {"case_id": f"{i}-a"}, case | {"case_id": f"{i}-b", "report_date": wrong(case["report_date"]), "close_date": wrong(case["close_date"])}]
        true.add((f"{i}-a", f"{i}-b"))
    for i in range(others):
        case = REPORT | {"completeness_score": -1.0 - i}
        rows += [case | {"case_id": f"x{i}-{side}", "report_date": day(), "onset_date": day()} for side in "ab"]
    found = {(r.case_id_a, r.case_id_b): r.match_probability for r in matching.probable_matches(R.cases(spark, rows), str(tmp_path)).collect()}
    assert len(true & set(found)) >= 0.95 * len(true)
    assert len(true & set(found)) >= 0.9 * len(found)
    assert all(0.5 <= p <= 1 for p in found.values())


def test_no_candidates(spark, tmp_path):
    assert matching.probable_matches(R.cases(spark, [REPORT | {"case_id": "a"}]), str(tmp_path)).collect() == []
