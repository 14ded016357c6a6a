"""Rates, weekly changes, tracing measures, alerts and statistics on
hand-built rows with known answers."""

from __future__ import annotations

import math

import pytest
import rows as R
from pyspark.sql import functions as F

from casewatch.functions.stats import chi2_sf
from casewatch.operators import cleaning, metrics, outbreak, quality, statistics, tracing


def _cases_in_weeks(spark, counts_by_date, disease="Measles", **extra):
    out = []
    for d, n in counts_by_date:
        out += [{"case_id": f"{d}-{i}", "disease_name": disease, "report_date": d, **extra} for i in range(n)]
    return cleaning.clean_cases(R.cases(spark, out))


def test_weekly_change_from_prior_observed_week(spark):
    cases = _cases_in_weeks(spark, [("2024-01-01", 4), ("2024-01-15", 6)])
    a1 = sorted((r.epi_week_num, r.prior_week_count, r.wow_change) for r in metrics.weekly_case_counts(cases).collect())
    assert a1 == [(1, None, None), (3, 4, 2)]
    a2 = sorted((r.epi_week_label, r.prior_week_count, r.wow_change) for r in metrics.weekly_change(cases).collect())
    assert a2 == [("2024-W01", None, 4), ("2024-W03", 4, 2)]


def test_rates_round_halves_away_from_zero(spark):
    one_in_16 = _cases_in_weeks(spark, [("2024-03-04", 1)], died="Y").unionByName(
        _cases_in_weeks(spark, [("2024-03-05", 15)], died="N"))
    row = metrics.weekly_case_counts(one_in_16).collect()[0]
    assert row.case_fatality_rate == 6.3
    many = _cases_in_weeks(spark, [("2024-03-04", 23)], died="Y").unionByName(
        _cases_in_weeks(spark, [("2024-03-05", 57)], died="N"))
    assert metrics.weekly_case_counts(many).collect()[0].case_fatality_rate == 28.8
    year = _cases_in_weeks(spark, [("2023-05-01", 9)], died="Y").unionByName(
        _cases_in_weeks(spark, [("2023-06-01", 1165)], died="N"))
    assert metrics.disease_year_summary(year).collect()[0].case_fatality_rate == 0.8


def test_completeness_grade_uses_unrounded_mean(spark):
    scores = [95.0] * 4 + [94.8]
    cases = cleaning.clean_cases(R.cases(spark, [{"case_id": str(i), "jurisdiction_id": "QV", "completeness_score": s}
                                                  for i, s in enumerate(scores)]))
    row = metrics.completeness_status(cases).collect()[0]
    assert row.avg_completeness_score == 95.0 and row.completeness_status == "YELLOW"


def test_icu_rules_differ_on_unknown(spark):
    df = R.cases(spark, [{"case_id": h or "null", "icu_admission": "Y", "hospitalized": h} for h in ("Y", "N", "U", None)])
    v12 = {r.case_id for r in quality.conditional_violations(df).collect()}
    v13 = {r.case_id for r in quality.icu_without_hospitalization(df).collect()}
    assert v12 == {"N", "U", "null"} and v13 == {"N", "null"}


def test_missingness_status_uses_rounded_share(spark):
    # 1000 rows; columns with 100, 100.4 -> 100, 101, 200, 201 nulls out of 1000
    n = 1000
    data = []
    for i in range(n):
        data.append({"case_id": str(i),
                     "disease_code": None if i < 100 else "X",
                     "sex": None if i < 101 else "F",
                     "race_ethnicity": None if i < 200 else "R",
                     "died": None if i < 201 else "N"})
    df = R.cases(spark, data)
    rep = {r.field: r.status for r in quality.column_missingness(df, "t").collect()}
    assert rep["disease_code"] == "OK"
    assert rep["sex"] == "WARNING — >10% missing"
    assert rep["race_ethnicity"] == "WARNING — >10% missing"
    assert rep["died"] == "ALERT — >20% missing"


def test_duplicate_rows_include_first_and_null_keys(spark):
    df = R.cases(spark, [{"case_id": k} for k in ("a", "a", "b", None, None)])
    rows = quality.duplicate_rows(df).collect()
    assert sorted((r.case_id or "-") for r in rows) == ["-", "-", "a", "a"]
    counts = {r.case_id: r.dupe_count for r in quality.duplicate_key_counts(df).collect()}
    assert counts == {"a": 2, None: 2}


def _tracing(spark, n_cases, traced, contacts_per_traced, became, lost, total_contacts):
    cases = R.cases(spark, [{"case_id": f"c{i}", "disease_name": "Pertussis", "jurisdiction_id": "QV"}
                            for i in range(n_cases)])
    rows = []
    for j in range(total_contacts):
        rows.append({"contact_id": f"k{j}", "case_id": f"c{j % traced}",
                     "became_case": "Y" if j < became else ("Unknown" if j % 2 else None),
                     "contact_status": "Lost to Follow-up" if j < lost else "Completed"})
    return cleaning.clean_cases(cases), cleaning.clean_contacts(R.contacts(spark, rows))


def test_tracing_coverage_and_attack_rates(spark):
    cases, contacts = _tracing(spark, 304, 211, None, 24, 23, 954)
    cov = tracing.tracing_coverage(cases, contacts).collect()[0]
    assert (cov.pct_cases_traced, cov.avg_contacts_per_case) == (69.4, 4.5)
    cases, contacts = _tracing(spark, 50, 40, None, 24, 23, 200)
    sar = tracing.secondary_attack_rate(cases, contacts).collect()[0]
    assert (sar.secondary_attack_rate, sar.loss_to_followup_rate) == (12.0, 11.5)


def test_outbreak_alert_thresholds(spark):
    # week 10 of each year: 18, 22, 39 cases, latest year last
    counts = [("2022-03-07", 18), ("2023-03-06", 22), ("2024-03-04", 39)]
    row = outbreak.outbreak_alerts(_cases_in_weeks(spark, counts)).collect()[0]
    assert (row.historical_mean, row.alert_threshold_2sd, row.alert_threshold_3sd) == (26.3, 36.8, 42.1)
    assert row.alert_status == "ALERT"
    five = [("2020-03-02", 1), ("2021-03-08", 1), ("2022-03-07", 1), ("2023-03-06", 1), ("2024-03-04", 9)]
    assert outbreak.outbreak_alerts(_cases_in_weeks(spark, five)).collect()[0].alert_status == "HIGH ALERT"
    four = [("2021-03-08", 1), ("2022-03-07", 1), ("2023-03-06", 1), ("2024-03-04", 9)]
    assert outbreak.outbreak_alerts(_cases_in_weeks(spark, four)).collect()[0].alert_status == "ALERT"


def test_rolling_alert_counts_missing_weeks_as_zero(spark):
    weekly = spark.createDataFrame(
        [("Flu", 2024, w, c) for w, c in [(1, 2), (2, 2), (5, 3)]] + [("Mpox", 2024, 6, 1)],
        "disease_name string, epi_year int, epi_week_num int, case_count bigint",
    )
    out = {(r.disease_name, r.epi_week_num): (r.case_count, r.rolling_mean, r.alert)
           for r in outbreak.rolling_alerts(weekly).collect()}
    assert len(out) == 12  # weeks 1..6 for both diseases
    assert out[("Flu", 4)] == (0, None, False)
    assert out[("Flu", 5)] == (3, 1.0, True)
    assert out[("Flu", 6)] == (0, 1.25, False)
    assert out[("Mpox", 6)] == (1, 0.0, True)


def test_chi_square_vectors(spark):
    cells = [("a", "x", 10), ("a", "y", 20), ("b", "x", 30), ("b", "y", 40)]
    df = spark.createDataFrame([(r, c) for r, c, n in cells for _ in range(n)], "age_group string, sex string")
    row = statistics.chi_square(df).collect()[0]
    assert row.chi_square == pytest.approx(0.7937, abs=1e-4)
    assert row.lr_chi_square == pytest.approx(0.8043, abs=1e-4)
    assert row.mh_chi_square == pytest.approx(0.7857, abs=1e-4)
    assert row.chi_df == 1 and row.chi_p == pytest.approx(0.3730, abs=1e-4)
    assert chi2_sf(15.507, 8) == pytest.approx(0.0500, abs=1e-4)
    assert chi2_sf(0.0, 3) == 1.0 and chi2_sf(200.0, 2) == pytest.approx(math.exp(-100), rel=1e-6)


def _rule_quantile(values, p):
    xs = sorted(values)
    n = len(xs)
    j = n * p
    if j == int(j):
        j = int(j)
        return (xs[j - 1] + xs[min(j, n - 1)]) / 2
    return xs[math.ceil(j) - 1]


def test_quartiles_follow_the_averaging_rule(spark):
    data = []
    for n in range(1, 41):
        data += [(f"g{n:02d}", float((k * 7) % (n + 3))) for k in range(n)]
    df = spark.createDataFrame(data, "disease_name string, completeness_score double")
    got = {r.disease_name: r for r in statistics.grouped_statistics(df, "completeness_score", "disease_name").collect()}
    by_group = {}
    for g, v in data:
        by_group.setdefault(g, []).append(v)
    for g, vals in by_group.items():
        for p, col in ((0.25, "p25"), (0.5, "median"), (0.75, "p75")):
            assert getattr(got[g], col) == _rule_quantile(vals, p), (g, col)
    small = spark.createDataFrame([("d", 1.0), ("d", 2.0), ("d", 3.0), ("d", 4.0), ("e", None)],
                                  "disease_name string, completeness_score double")
    rows = {r.disease_name: r for r in statistics.grouped_statistics(small, "completeness_score", "disease_name").collect()}
    d = rows["d"]
    assert (d.p25, d.median, d.p75) == (1.5, 2.5, 3.5) and d.std == pytest.approx(1.2910, abs=1e-4)
    assert rows["e"].n == 0 and rows["e"].median is None


def test_frequency_with_missing_puts_null_first(spark):
    df = spark.createDataFrame([("F",), ("M",), (None,), ("F",)], "sex string")
    out = [(r.level, r.frequency, r.cumulative_frequency, r.cumulative_percent)
           for r in statistics.frequency_with_missing(df, ["sex"]).orderBy("cumulative_frequency").collect()]
    assert out == [(None, 1, 1, 25.0), ("F", 2, 3, 75.0), ("M", 1, 4, 100.0)]


def test_weekly_counts_sum_to_dated_cases(spark, small_dir):
    from casewatch.sources.tables import read_table

    cases = cleaning.clean_cases(read_table(spark, small_dir, "case_reports"))
    dated = cases.where(F.col("report_date").isNotNull() & F.col("disease_name").isNotNull()).count()
    total = metrics.weekly_case_counts(cases).agg(F.sum("case_count")).collect()[0][0]
    assert total == dated
