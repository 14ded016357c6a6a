"""Alerts for overdue investigations, on reports made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
import rows as R

from casewatch.streaming.overdue import LATEST, OverdueWatch, latest_in_time


def at(day, hour=0):
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day - 1)


def report(case_id, seq, received, status="Open", reported="2024-01-01"):
    return {"case_id": case_id, "record_seq": seq, "received_at": received, "investigation_status": status, "report_date": reported, "disease_name": f"v{seq}"}


BATCHES = [
    [report("late", 1, at(2)), report("in time", 2, at(2)), report("undated", 3, at(2), reported="x"), report(None, 4, at(2)), report("new", 5, at(20), reported="2024-01-20")],
    [report("in time", 6, at(22, 23), "Closed"), report("late", 7, at(22, 23), "In Progress")],  # the 21st day after the report
    [report("late", 8, at(23, 1), "Closed"), report("old", 9, at(30), reported="2023-01-01"), report("closed", 10, at(30), "Closed", "2023-01-01")],
    [report("late", 1, at(2)), report("old", 9, at(30), reported="2023-01-01")],  # delivered again
]
EXPECTED = {("late", "In Progress", "v7", at(23)), ("old", "Open", "v9", at(30))}


@pytest.mark.parametrize("replayed", [False, True])
def test_alerts_come_as_time_passes_and_stay(spark, tmp_path, replayed):
    counts = []
    for number, rows in enumerate(BATCHES):
        for _ in range(1 + replayed):  # stopped after writing, before the batch was committed
            watch = OverdueWatch(str(tmp_path))
            watch(R.cases(spark, rows), number)
        counts.append(watch.alerts.current(spark).count())
    assert counts == [0, 0, 2, 2]
    assert {(r.case_id, r.investigation_status, r.disease_name, r.alert_at) for r in watch.alerts.current(spark).collect()} == EXPECTED
    watch(R.cases(spark, [report("other", 11, at(60), "Closed")]), len(BATCHES))
    assert "new" in {r.case_id for r in watch.alerts.current(spark).collect()}  # nothing more had arrived about it


def test_nothing_arrived(spark, tmp_path):
    watch = OverdueWatch(str(tmp_path))
    watch(R.cases(spark, []), 0)
    assert watch.alerts.current(spark).count() == 0


def test_versions_move_once_to_find_the_latest(spark):
    columns = f"case_id string, report_date date, alert_at timestamp, latest {LATEST}"
    due = spark.createDataFrame([("a", at(1).date(), at(23), None)], columns)
    found = latest_in_time(due, R.cases(spark, [report("a", 1, at(2)), report("a", 2, at(22)), report("a", 3, at(24)), report("b", 4, at(2))]))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2  # cases and versions
    assert [(r.case_id, r.latest.record_seq) for r in found.collect()] == [("a", 2)]
