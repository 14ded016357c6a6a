"""Estimates of how many cases a recent week will have once late reports are in.

Cases are counted by week and by age of arrival: 0 if the report was received
before its week ended, 1 in the week after, and so on. From weeks that are old
enough, these counts show by how much a week still grows at each age. Those
growth factors, over all diseases together, carry a young week's count forward
(the chain-ladder method). An estimate for a moment uses only what had been
received by then.

The table of arrivals has one row for each disease, week and age, so its size
depends on the years covered and not on the number of cases. Its totals over
all diseases are small enough for the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK_SECONDS = 7 * 24 * 3600
MONDAY = 4 * 24 * 3600  # 1970-01-05 00:00 UTC
WEEK_KEYS = ("disease_name", "epi_year", "epi_week_num", "week")


def arrivals(cases: DataFrame) -> DataFrame:
    """``(disease_name, epi_year, epi_week_num, week, age, n)`` over cleaned cases with a report date and a disease.

    ``week`` counts weeks since Monday 1970-01-05. A report that arrives before
    its own week has age 0.
    """
    week = F.floor((F.unix_date("report_date") - 4) / 7)
    since_end = F.unix_seconds("received_at") - MONDAY - (F.col("week") + 1) * WEEK_SECONDS
    return (
        cases.where("report_date is not null and disease_name is not null")
        .withColumn("week", week)
        .withColumn("age", F.greatest(F.lit(0), F.floor(since_end / WEEK_SECONDS) + 1))
        .groupBy(*WEEK_KEYS, "age")
        .agg(F.count("*").alias("n"))
    )


def growth(counts: np.ndarray, moment: int) -> np.ndarray:
    """By which factor a week of each age will still grow, as known at the end of week ``moment``.

    ``counts`` has the arrivals by week and age. Factors of ages that no week
    has reached yet are 1.
    """
    n_weeks, n_ages = counts.shape
    known = counts.cumsum(axis=1).cumsum(axis=0)  # cases of all weeks up to one that have arrived by an age
    ages = np.arange(1, n_ages)
    last = np.minimum(moment - ages, n_weeks - 1)  # the youngest week that has the age
    before, after = known[last, ages - 1], known[last, ages]
    steps = np.where((last >= 0) & (before > 0), after / np.maximum(before, 1), 1.0)
    return np.append(np.cumprod(steps[::-1])[::-1], 1.0)


def _totals(found: DataFrame) -> tuple[int, np.ndarray]:
    """The first week, and all diseases' arrivals by week and age."""
    rows = np.array(found.groupBy("week", "age").agg(F.sum("n")).collect(), np.int64).reshape(-1, 3)
    if not len(rows):
        return 0, np.zeros((0, 1), np.int64)
    first = rows[:, 0].min()
    counts = np.zeros((rows[:, 0].max() - first + 1, rows[:, 1].max() + 1), np.int64)
    counts[rows[:, 0] - first, rows[:, 1]] = rows[:, 2]
    return int(first), counts


def weekly_count_nowcast(found: DataFrame, oldest: int = 3) -> DataFrame:
    """Known, estimated and final count of each disease and week, as of its end and up to ``oldest`` weeks later.

    ``found`` is a stored table of :func:`arrivals`. The estimate is never below
    the known count, and 0 while nothing has arrived.
    """
    first, counts = _totals(found)
    factors = []
    for moment in range(len(counts) + oldest if len(counts) else 0):
        factor = growth(counts, moment)
        factors += [(first + moment - old, old, float(factor[min(old, len(factor) - 1)])) for old in range(oldest + 1)]
    factors = found.sparkSession.createDataFrame(factors, "week long, weeks_old int, factor double")
    known = [F.struct(F.lit(old).alias("weeks_old"), F.sum(F.when(F.col("age") <= old, F.col("n")).otherwise(0)).alias("known")) for old in range(oldest + 1)]
    weeks = found.groupBy(*WEEK_KEYS).agg(F.array(*known).alias("moments"), F.sum("n").alias("final_count"))
    rows = weeks.select(*WEEK_KEYS, "final_count", F.inline("moments")).join(factors, ["week", "weeks_old"])
    return rows.select(
        "disease_name", "epi_year", "epi_week_num", "weeks_old",
        F.col("known").alias("known_count"), (F.col("known") * F.col("factor")).alias("nowcast"), "final_count",
    )


def completed_series(series: DataFrame, found: DataFrame) -> DataFrame:
    """A weekly series (``disease_name``, ``week_start``, ``case_count``) with estimates of the final counts.

    They are made for the end of the last week but one in which reports were
    received, since the last may still be running; later weeks are left out.
    """
    first, counts = _totals(found)
    weeks, ages = np.nonzero(counts)
    now = int((weeks + ages).max()) - 1 if len(weeks) else -1
    factor = growth(counts, now) if now >= 0 else np.ones(1)
    rows = [(first + i, float(factor[min(now - i, len(factor) - 1)])) for i in range(min(now + 1, len(counts)))]
    factors = series.sparkSession.createDataFrame(rows, "week long, factor double")
    known = found.where(F.col("week") + F.col("age") <= first + now).groupBy("disease_name", "week").agg(F.sum("n").alias("known"))
    placed = series.withColumn("week", F.floor((F.unix_date("week_start") - 4) / 7)).join(factors, "week").join(known, ["disease_name", "week"], "left")
    return placed.withColumn("case_count", F.coalesce("known", F.lit(0)) * F.col("factor")).select(series.columns)
