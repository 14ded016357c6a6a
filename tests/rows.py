"""Small hand-built feed rows for unit tests.

All values are made up for the tests; unspecified columns are null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casewatch.schema import CASE_REPORTS, CONTACTS, JURISDICTIONS, LAB_RESULTS

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    data = []
    for i, r in enumerate(rows):
        full = {n: None for n in names}
        if "record_seq" in names:
            full["record_seq"] = i + 1
            full["received_at"] = T0 + dt.timedelta(hours=i)
        full.update(r)
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, schema)


def cases(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return _frame(spark, CASE_REPORTS, rows)


def labs(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return _frame(spark, LAB_RESULTS, rows)


def contacts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return _frame(spark, CONTACTS, rows)


def jurisdictions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return _frame(spark, JURISDICTIONS, rows)
