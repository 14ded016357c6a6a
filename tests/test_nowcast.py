"""Nowcasts of weekly counts, on arrivals made up for the tests and on the given feed."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
import rows as R
from pyspark.sql import functions as F

from casewatch.operators import cleaning, nowcast
from casewatch.sources.tables import read_table


def made_up(spark, n_weeks=20, last_received=None):
    """Each week 8 reports arrive in time, 4 a week later and 4 three weeks later."""
    rows = []
    for week in range(n_weeks):
        monday = dt.datetime(2024, 1, 1) + dt.timedelta(weeks=week)
        for i in range(16):
            received = monday + dt.timedelta(days=6 + (0 if i < 8 else 7 if i < 12 else 21))
            if last_received is None or received < last_received:
                rows.append({"case_id": f"{week}-{i}", "disease_name": "Measles", "report_date": f"{monday:%Y-%m-%d}", "received_at": received})
    return nowcast.arrivals(cleaning.clean_cases(R.cases(spark, rows)))


def test_growth_by_hand():
    counts = np.array([[8, 4, 0, 4]] * 6)
    assert nowcast.growth(counts, 5).tolist() == [2.0, 16 / 12, 16 / 12, 1.0]
    assert nowcast.growth(counts, 1).tolist() == [1.5, 1.0, 1.0, 1.0]  # nothing known yet of later arrivals
    assert nowcast.growth(counts, 0).tolist() == [1.0] * 4


def test_steady_delays_are_foreseen_exactly(spark):
    found = {(r.epi_week_num, r.weeks_old): r for r in nowcast.weekly_count_nowcast(made_up(spark)).collect()}
    assert len(found) == 20 * 4
    for week in range(5, 21):
        assert [found[week, old].known_count for old in range(4)] == [8, 12, 12, 16]
        assert [found[week, old].nowcast for old in range(4)] == pytest.approx([16.0] * 4)
        assert found[week, 0].final_count == 16


def test_later_reports_change_no_earlier_estimate(spark):
    moment = dt.datetime(2024, 1, 1) + dt.timedelta(weeks=12)
    whole = {(r.epi_week_num, r.weeks_old): r.nowcast for r in nowcast.weekly_count_nowcast(made_up(spark)).collect()}
    early = {(r.epi_week_num, r.weeks_old): r.nowcast for r in nowcast.weekly_count_nowcast(made_up(spark, last_received=moment)).collect()}
    known_then = [(week, old) for week, old in early if week + old <= 12]
    assert len(known_then) == 42
    assert [early[k] for k in known_then] == pytest.approx([whole[k] for k in known_then])


def test_series_is_completed_up_to_the_last_full_week(spark):
    found = made_up(spark, last_received=dt.datetime(2024, 1, 1) + dt.timedelta(weeks=12))
    series = found.groupBy("disease_name", F.expr("date_add(date'1970-01-05', int(7 * week))").alias("week_start")).agg(F.sum("n").alias("case_count"))
    counts = [r.case_count for r in nowcast.completed_series(series, found).orderBy("week_start").collect()]
    assert len(counts) == 11 and counts == pytest.approx([16] * 11)
    assert nowcast.completed_series(series.limit(0), found.limit(0)).count() == 0


def test_no_cases(spark):
    assert nowcast.weekly_count_nowcast(made_up(spark, 0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_estimates_halve_the_error_of_the_known_counts(spark, root, size):
    cases = cleaning.clean_cases(read_table(spark, os.path.join(root, size), "case_reports"))
    rows = nowcast.weekly_count_nowcast(nowcast.arrivals(cases)).toPandas()
    assert (rows["nowcast"] >= rows["known_count"]).all()
    rows = rows[rows["weeks_old"] == 0]
    rows = rows[rows.groupby("disease_name")["final_count"].transform("mean") >= 50]
    error, plain = ((rows["final_count"] - rows[c]).abs().sum() for c in ("nowcast", "known_count"))
    assert error < plain / 2 or size == "sf0.01" and not len(rows)
