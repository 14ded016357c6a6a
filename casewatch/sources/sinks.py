"""Writing tables and report files.

Tables are written as Parquet with ``overwrite``, so rerunning a job replaces
its outputs. Report tables, which are small aggregates, can also be written
as one headered CSV file; only aggregates go through ``coalesce(1)``, never
case-level tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table: later steps read the files
    instead of recomputing the lineage, which also survives executor loss."""
    write_table(df, path)
    return spark.read.parquet(path)


def export_summary(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write a small report table as a single headered CSV file in a given order."""
    one = df.coalesce(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    one.write.mode("overwrite").option("header", True).csv(path)


def write_tables(tables: dict[str, DataFrame], max_parallel: int = 4) -> None:
    """Write independent tables (``{path: df}``) as concurrent Spark jobs.

    Each output of a multi-output run is a small job that leaves most
    executor cores idle; submitting a few at once from driver threads keeps
    the cluster busy. The first failure is raised after all jobs finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        futures = [pool.submit(write_table, df, path) for path, df in tables.items()]
    for f in futures:
        f.result()
