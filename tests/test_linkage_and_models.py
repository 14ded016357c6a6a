"""Queries without reference SQL, checked against brute force, exact
answers or held-out accuracy."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import rows as R
from pyspark.sql import functions as F

from casewatch.operators import approximate, cleaning, linkage, metrics, modeling, outbreak
from casewatch.sources.tables import read_table


def _union_find_clusters(rows, cols):
    ci, si, ri = cols.index("case_id"), cols.index("record_seq"), cols.index("received_at")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        a, b = find(a), find(b)
        if a != b:
            parent[max(a, b)] = min(a, b)

    by_id, by_content = {}, {}
    for r in rows:
        s = r[si]
        parent.setdefault(s, s)
        if r[ci] is not None:
            union(s, by_id.setdefault(r[ci], s))
        key = tuple(v for i, v in enumerate(r) if i not in (ci, si, ri))
        union(s, by_content.setdefault(key, s))
    return {r[si]: (r[ci], find(r[si])) for r in rows}


def test_clusters_follow_links_transitively(spark, tmp_path):
    a = {"disease_name": "Measles", "report_date": "2024-01-02", "sex": "F"}
    b = {"disease_name": "Measles", "report_date": "2024-01-02", "sex": "M"}
    df = R.cases(spark, [
        {"case_id": "C1", **a},            # 1
        {"case_id": "C1", **b},            # 2: correction of C1
        {"case_id": "C2", **b},            # 3: same content as 2 under another id -> joins C1
        {"case_id": "C3", **a, "age_years": 3.0},  # 4: alone
        {"case_id": None, **a, "age_years": 3.0},  # 5: null id, same content as 4
        {"case_id": None, "disease_name": "Mpox"},  # 6: null id, alone (null ids do not link)
        {"case_id": "C2", **b},            # 7: repeat of 3's content and id
    ])
    got = {r.record_seq: r.cluster_id for r in linkage.linked_report_clusters(df, str(tmp_path)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 1}


def test_clusters_match_brute_force_on_odd_tables(spark, odd_dir, tmp_path):
    got = {r.record_seq: (r.case_id, r.cluster_id)
           for r in linkage.linked_report_clusters(read_table(spark, odd_dir, "case_reports"), str(tmp_path)).collect()}
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(odd_dir, 'case_reports.parquet')}')")
    assert got == _union_find_clusters(rel.fetchall(), rel.columns)


def test_approx_distinct_within_bounds(spark, odd_dir):
    raw = read_table(spark, odd_dir, "case_reports")
    approx = approximate.approx_weekly_distinct_cases(raw)
    d = cleaning.parse_date("report_date")
    exact = (raw.where(F.col("case_id").isNotNull() & d.isNotNull())
             .groupBy("disease_name", F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("epi_year"),
                      F.weekofyear(d).cast("int").alias("epi_week_num"))
             .agg(F.count_distinct("case_id").alias("exact"), F.count("*").alias("n")))
    joined = approx.join(exact, [approx.disease_name.eqNullSafe(exact.disease_name),
                                 approx.epi_year == exact.epi_year, approx.epi_week_num == exact.epi_week_num])
    rows = joined.select("approx_distinct_cases", "exact", "reports", "n").collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        assert r.reports == r.n
        assert r.approx_distinct_cases <= r.reports
        assert abs(r.approx_distinct_cases - r.exact) <= 0.05 * r.exact


def test_approx_quantiles_rank_error(spark, odd_dir):
    cases = cleaning.clean_cases(read_table(spark, odd_dir, "case_reports"))
    finished = metrics.finished_with_duration(cases)
    values = {}
    for r in finished.select("disease_name", "days_to_close").collect():
        values.setdefault(r.disease_name, []).append(r.days_to_close)
    for r in approximate.approx_duration_quantiles(cases).collect():
        xs = sorted(values[r.disease_name])
        assert r.n == len(xs)
        for p, v in ((0.5, r.approx_median), (0.9, r.approx_p90)):
            target = math.ceil(p * len(xs))
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * len(xs) + 1e-9


def _auc(y, p):
    order = np.argsort(p, kind="mergesort")
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    # average ranks of ties
    _, inv, counts = np.unique(p, return_inverse=True, return_counts=True)
    sums = np.bincount(inv, weights=ranks)
    ranks = (sums / counts)[inv]
    n1 = y.sum()
    n0 = len(y) - n1
    return (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_hospitalization_model_ranks_held_out_cases(spark, root):
    sf = os.path.join(root, "sf0.01")
    cases = cleaning.clean_cases(read_table(spark, sf, "case_reports"))
    scored = modeling.hospitalization_risk(cases, read_table(spark, sf, "jurisdictions"))
    pdf = scored.toPandas()
    assert len(pdf) == cases.count()
    assert pdf["hospitalization_probability"].between(0, 1).all()
    held = pdf[pdf["split"] == "holdout"]
    y = (held["hospitalized"] == "Y").to_numpy().astype(int)
    assert _auc(y, held["hospitalization_probability"].to_numpy()) > 0.6


def test_copies_under_another_id_are_on_the_same_side_of_the_split(spark):
    case = {"disease_name": "Measles", "report_date": "2024-01-02", "hospitalized": "Y"}
    rows = [{"case_id": f"C{i}{end}", "age_years": float(i), **case} for i in range(40) for end in ("", "-DUP")]
    places = R.jurisdictions(spark, [])
    found = modeling.risk_features(cleaning.clean_cases(R.cases(spark, rows)), places).select("age_years", "_split").distinct()
    assert found.count() == 40
    assert found.select("_split").distinct().count() == 2


def test_forecast_beats_series_mean_on_held_out_weeks(spark, root):
    sf = os.path.join(root, "sf0.01")
    weekly = metrics.weekly_case_counts(cleaning.clean_cases(read_table(spark, sf, "case_reports")))
    filled = outbreak.filled_weekly_series(weekly)
    last = filled.agg(F.max("week_start")).collect()[0][0]
    cutoff = F.date_sub(F.lit(last), 7 * 8)
    train = filled.where(F.col("week_start") <= cutoff)
    actual = filled.where(F.col("week_start") > cutoff).withColumnRenamed("case_count", "actual")
    fc = modeling.weekly_count_forecast(train, horizon=8)
    means = train.groupBy("disease_name").agg(F.avg("case_count").alias("mean"))
    j = fc.join(actual, ["disease_name", "week_start"]).join(means, "disease_name").toPandas()
    assert len(j) == 8 * means.count()
    big = j[j.groupby("disease_name")["actual"].transform("sum") >= 40]
    mae_model = (big["forecast"] - big["actual"]).abs().mean()
    mae_mean = (big["mean"] - big["actual"]).abs().mean()
    assert mae_model < mae_mean
    assert ((big["actual"] >= big["lower"]) & (big["actual"] <= big["upper"])).mean() >= 0.5
