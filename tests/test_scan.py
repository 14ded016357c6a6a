"""Space-time clusters: scores by brute force, planted clusters and p values, on counts made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import rows as R

from casewatch.operators import cleaning, scan

PLACES = {"AA": "Region 1", "BB": "Region 1", "CC": "Region 2", "DD": "Region 3"}


def table(spark, counts, disease="Measles"):
    rows = [(disease, PLACES[p], p, w, int(n)) for p, line in zip(PLACES, counts) for w, n in enumerate(line) if n]
    return spark.createDataFrame(rows, "disease_name string, region string, jurisdiction_id string, week long, n long")


def brute_force(counts, longest):
    """The best window of each zone as (score, weeks, first, count), by the plain definition."""
    zones = {p: [i] for i, p in enumerate(PLACES)} | {r: [i for i, q in enumerate(PLACES.values()) if q == r] for r in PLACES.values()}
    total, best = counts.sum(), {}
    for zone, members in zones.items():
        for length in range(1, longest + 1):
            for first in range(counts.shape[1] - length + 1):
                c, w = counts[members, first : first + length].sum(), counts[:, first : first + length].sum()
                e = counts[members].sum() * w / total
                if c > e:
                    score = c * math.log(c / e) + ((total - c) * math.log((total - c) / (total - e)) if total > c else 0)
                    if zone not in best or score > best[zone][0] + 1e-9:
                        best[zone] = (score, length, first, c)
    return best


def test_scores_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    counts = rng.poisson(0.7, (4, 30))
    counts[:, 10:19] = 0  # a gap longer than any window
    found = scan.space_time_clusters(table(spark, counts), replicas=19).collect()
    expected = brute_force(counts, 8)
    assert {r.zone for r in found} == set(expected)
    for r in found:
        score, length, first, c = expected[r.zone]
        assert (r.weeks, (r.first_week.toordinal() - 719163 - 4) // 7, r.case_count) == (length, first, c)
        assert math.isclose(r.score, score, rel_tol=1e-9) and 0 < r.p_value <= 1


def test_planted_cluster_is_found(spark):
    counts = np.full((4, 40), 5)
    counts[2, 20:23] += 25
    found = {r.zone: r for r in scan.space_time_clusters(table(spark, counts)).collect()}
    assert (found["CC"].weeks, found["CC"].case_count, found["CC"].p_value) == (3, 90, 0.001)
    assert found["AA"].p_value > 0.05


def test_dealt_out_data_have_even_p_values(spark):
    rng = np.random.default_rng(2)
    by_week, by_place = rng.integers(1, 9, 20), None
    by_place = rng.multinomial(by_week.sum(), [0.4, 0.3, 0.2, 0.1])
    tables = [table(spark, scan.deal_weeks(rng, by_week, by_place), f"D{i}") for i in range(60)]
    counts = spark.createDataFrame([r for t in tables for r in t.collect()], tables[0].schema)
    lowest = np.sort([r[1] for r in scan.space_time_clusters(counts, replicas=99).groupBy("disease_name").agg({"p_value": "min"}).collect()])
    assert len(lowest) == 60
    assert np.abs(lowest - (np.arange(60) + 0.5) / 60).max() < 0.21  # Kolmogorov-Smirnov, level 0.01


def test_dealing_keeps_totals_of_any_size():
    rng = np.random.default_rng(3)
    for factor in (1, 10**9):
        by_week, by_place = np.array([5, 0, 9, 6]) * factor, np.array([7, 0, 13]) * factor
        dealt = scan.deal_weeks(rng, by_week, by_place)
        assert (dealt >= 0).all() and (dealt.sum(axis=0) == by_week).all() and (dealt.sum(axis=1) == by_place).all()


def test_only_dated_cases_of_known_places_count(spark):
    case = {"disease_name": "Measles", "jurisdiction_id": "AA", "report_date": "1970-01-12"}
    rows = [case, case, case | {"jurisdiction_id": "aa"}, case | {"jurisdiction_id": None}, case | {"report_date": "x"}, case | {"disease_name": None}]
    cases = cleaning.clean_cases(R.cases(spark, [r | {"case_id": str(i)} for i, r in enumerate(rows)]))
    places = R.jurisdictions(spark, [{"jurisdiction_id": "AA", "region": "Region 1"}])
    counts = scan.space_time_counts(cases, places)
    assert [(r.week, r.n) for r in counts.collect()] == [(1, 2)]
    assert scan.space_time_clusters(counts).count() == 0  # one zone holds all cases
    assert scan.space_time_clusters(counts.limit(0)).count() == 0
