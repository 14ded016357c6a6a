"""Every job with reference SQL returns the same rows as DuckDB running that
SQL over the same tables: the small scale and the table copy with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from compare import compare
from reference_registry import REFERENCE_SQL

from casewatch.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, root, name, folder):
    data_dir = os.path.join(root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    problems = compare(df, data_dir, REFERENCE_SQL[name])
    assert not problems, "\n".join(problems)
