"""Incremental merge of newly received case reports into the cleaned case table.

The feed is read as a stream; each micro-batch is cleaned (first report per
case id within the batch, typed dates, repaired codes, week, flags) and the
case ids the target already holds are left out, so a later correction never
replaces a stored row and a repeated delivery adds nothing. A batch replayed
after a stop writes the same rows again (see ``feed.KeyedTable``). Progress is recorded by the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.operators.cleaning import clean_cases
from casewatch.schema import CASE_REPORTS
from casewatch.sources.workspace import join
from casewatch.streaming.feed import KeyedTable, run_available


class CaseMerge:
    """``foreachBatch`` function that inserts unseen cleaned cases into ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self.table = KeyedTable(target, clean_cases(spark.createDataFrame([], CASE_REPORTS)).schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.insert(clean_cases(batch), batch_id, batch)


def merge_case_feed(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Merge everything available in the feed into ``out_dir``/cases_clean; return the table."""
    merge = CaseMerge(spark, join(out_dir, "cases_clean"))
    run_available(feed.writeStream.foreachBatch(merge), join(out_dir, "_checkpoint"))
    return merge.table.current(spark)
