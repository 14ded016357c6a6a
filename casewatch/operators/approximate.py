"""Approximate aggregates for very large feeds: distinct cases per week and
duration quantiles, with bounded memory per group.

Distinct cases use the DataSketches HyperLogLog sketch (``hll_sketch_agg``):
a bounded-size, mergeable sketch per group that keeps exact hash coupons
while a group is small and switches to HLL registers as it grows, so small
weeks are counted (almost always) exactly and large ones within about
0.4% (lgConfigK 16). ``percentile_approx`` is a mergeable quantile summary
whose rank error is at most ``1 / accuracy`` of the group size.
Both aggregate partially on the map side, so a hot group never gathers its
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.dates import iso_week, iso_week_year, parse_date
from casewatch.operators.metrics import finished_with_duration

# log2 of the number of HLL registers of the distinct-count sketch
DISTINCT_LG_K = 16
# rank accuracy of the quantile summary: error at most n / QUANTILE_ACCURACY
QUANTILE_ACCURACY = 10_000


def approx_weekly_distinct_cases(reports: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per disease name (as stored) and ISO week of a valid report date: exact
    report count and estimated distinct case ids, never above the report count."""
    d = parse_date("report_date")
    dated = reports.where(F.col("case_id").isNotNull()).withColumn("_d", d).where(F.col("_d").isNotNull())
    agg = dated.groupBy(
        "disease_name", iso_week_year("_d").alias("epi_year"), iso_week("_d").alias("epi_week_num")
    ).agg(F.count("*").alias("reports"), F.hll_sketch_estimate(F.hll_sketch_agg("case_id", lg_k)).alias("_est"))
    return agg.select(
        "disease_name", "epi_year", "epi_week_num", "reports",
        F.least(F.col("_est"), F.col("reports")).alias("approx_distinct_cases"),
    )


def approx_duration_quantiles(cases: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of days to close per disease
    (finished investigations with a duration); values are taken from the data."""
    q = F.percentile_approx("days_to_close", [0.5, 0.9], accuracy)
    agg = finished_with_duration(cases).groupBy("disease_name").agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select(
        "disease_name", "n", F.col("_q")[0].alias("approx_median"), F.col("_q")[1].alias("approx_p90")
    )
