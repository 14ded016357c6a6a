"""Physical-plan checks: pruning and pushdown reach the Parquet scan, the
deduplication cuts a hot key before the shuffle, and no row-at-a-time
Python runs in the relational jobs."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from casewatch.plans import jobs


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.key_field_missingness(spark, small_dir))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    for unused in ("race_ethnicity", "case_status", "received_at", "close_date"):
        assert unused not in schema_line


def test_filter_is_pushed_to_the_scan(spark, small_dir):
    text = plan_text(jobs.conditional_violations(spark, small_dir))
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line)
    assert "icu_admission" in pushed


def test_dedup_limits_each_key_before_the_shuffle(spark, small_dir):
    lines = plan_text(jobs.remove_duplicates(spark, small_dir), "simple").splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(case_id" in line)
    below = lines[exchange + 1:]
    assert any("WindowGroupLimit" in line and "Partial" in line for line in below)


def test_contacts_are_aggregated_before_the_join(spark, small_dir):
    text = plan_text(jobs.contact_tracing_metrics(spark, small_dir))
    assert "HashAggregate" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize(
    "name",
    ["clean_cases", "weekly_case_counts", "analytical_dataset", "validation_suite", "contact_tracing_metrics",
     "outbreak_alerts", "grouped_statistics", "rolling_alerts", "linked_report_clusters"],
)
def test_no_row_at_a_time_python(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in text
    assert "CartesianProduct" not in text
