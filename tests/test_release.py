"""Public-use release of cases made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import rows as R

from casewatch.operators import cleaning, release
from casewatch.plans import jobs


def released(spark, rows, folder):
    cases = cleaning.clean_cases(R.cases(spark, [r | {"case_id": str(i)} for i, r in enumerate(rows)]))
    return release.public_use_release(cases, str(folder)).collect()


def test_only_as_much_is_withheld_as_needed(spark, tmp_path):
    case = {"disease_name": "Measles", "report_date": "2024-03-05", "jurisdiction_id": "QV", "sex": "F", "age_group": "0-4"}
    races = ["Hispanic"] * 12 + ["NH White"] * 5 + ["NH Black"] * 4 + [None] * 2
    rows = [case | {"race_ethnicity": r, "died": "Y"} for r in races]
    rows += [case | {"disease_name": "Mumps"}] * 10  # too few in any way
    rows += [case | {"disease_name": "Rabies", "report_date": d} for d in ["2024-01-01"] * 6 + [None] * 5]
    found = Counter((r.disease_name, r.report_month, r.sex, r.race_ethnicity, r.withheld_columns, r.died) for r in released(spark, rows, tmp_path))
    assert found == {
        ("Measles", "2024-03", "F", "Hispanic", 0, "Y"): 12, ("Measles", "2024-03", "F", None, 1, "Y"): 11,
        ("Rabies", None, None, None, 5, None): 11,
    }


def test_no_cases(spark, tmp_path):
    assert released(spark, [], tmp_path) == []


def plainly(cases: list[tuple], smallest: int = 11) -> Counter:
    """Released values by the plain definition, step by step over the cases."""
    out, left = Counter(), cases
    for withheld in range(6):
        shared = Counter(c[: 6 - withheld] for c in left)
        for c in left:
            if shared[c[: 6 - withheld]] >= smallest:
                out[(*c[: 6 - withheld], *[None] * withheld, withheld)] += 1
        left = [c for c in left if shared[c[: 6 - withheld]] < smallest]
    return out


def test_equals_the_plain_definition(spark, root):
    folder = os.path.join(root, "sf0.01")
    rows = jobs.clean_cases(spark, folder).selectExpr("disease_name", "date_format(report_date, 'yyyy-MM')", *release.IDENTIFYING[2:]).collect()
    found = Counter(tuple(r)[:7] for r in jobs.public_use_release(spark, folder).collect())
    assert found == plainly([tuple(r) for r in rows])
    assert min(found.values()) >= 11
