"""Reading the four feeds from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from casewatch.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed as Parquet. Columns are selected in schema order so that
    downstream code sees a stable layout; Catalyst prunes the unused ones."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = [f.name for f in TABLE_SCHEMAS[name].fields if f.name in df.columns] if name in TABLE_SCHEMAS else df.columns
    return df.select(*cols)


def load_tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    """Lazy ``{name: DataFrame}`` for the requested feeds (all four by default)."""
    names = names or tuple(TABLE_SCHEMAS)
    return {n: read_table(spark, data_dir, n) for n in names}
