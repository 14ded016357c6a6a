"""CSV files with line breaks inside fields, over values made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pyarrow as pa
import pytest

from casewatch.sources import workspace

SCHEMA = "id long, note string, at timestamp, other string"
PARTS = ["a", ",", '"', "\n", "\r\n", " ", "é", "NA", "; ", "\\", '""']


def rows(n):
    rng = random.Random(6)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(9))) for _ in range(n)]
    return [(i, t or None, dt.datetime(2024, 1, 1, 0, 0, 0, i), rng.choice([None, "  x ", "NULL", "\n"])) for i, t in enumerate(texts)]


@pytest.fixture
def small_ranges(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "50")
    yield
    spark.conf.set(key, before)


def test_an_earlier_version_can_be_read_after_a_rerun(spark):
    assert workspace.current_version(spark, "test", "here") is None
    results = []
    for n in (3, 5):
        out = workspace.new_version(spark, "test", "here")
        spark.range(n).write.parquet(workspace.join(out, "t"))
        results.append(spark.read.parquet(workspace.join(out, "t")))
        workspace.publish(spark, out)
        assert workspace.current_version(spark, "test", "here") == out
    assert [r.count() for r in results] == [3, 5]
