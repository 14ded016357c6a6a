"""Outbreak detection: seasonal baselines, latest-year alerts, rolling alerts
over a zero-filled week spine, and outbreak-associated case shares.

Cases are first reduced to weekly counts per disease; every window below runs
on those weekly rows (diseases x weeks), not on case rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.operators.metrics import share_of

HIGH_ALERT = "HIGH ALERT"
ALERT = "ALERT"
WITHIN_RANGE = "Within Expected Range"


def weekly_counts(cases: DataFrame) -> DataFrame:
    """Dated cases per (disease_name, ISO year, ISO week); null disease is a group.

    Also keeps the latest calendar report year seen in each group, so the
    latest year of the whole table comes from the aggregated rows.
    """
    return (
        cases.where(F.col("report_date").isNotNull())
        .groupBy("disease_name", "epi_year", "epi_week_num")
        .agg(F.count("*").alias("case_count"), F.max(F.year("report_date")).alias("_max_report_year"))
    )


def seasonal_baseline(cases: DataFrame) -> DataFrame:
    """Mean and (max - min) / 4 of weekly counts per disease and ISO week number, all years."""
    return (
        weekly_counts(cases)
        .groupBy("disease_name", "epi_week_num")
        .agg(
            F.avg("case_count").alias("historical_mean"),
            ((F.max("case_count") - F.min("case_count")) / F.lit(4.0)).alias("approx_stddev"),
        )
    )


def outbreak_alerts(
    cases: DataFrame,
    moderate: float = 2.0,
    high: float = 3.0,
    exclude_current: bool = False,
) -> DataFrame:
    """Latest-year weekly counts against their seasonal baseline.

    The baseline covers every year, the latest included, unless
    ``exclude_current``; weeks without cases are not in it. The latest year
    is the greatest calendar year of any report date.
    """
    weekly = weekly_counts(cases)
    current_year = F.max("_max_report_year").over(Window.partitionBy())
    weekly = weekly.withColumn("_current_year", current_year)
    w = Window.partitionBy("disease_name", "epi_week_num")
    hist = F.col("case_count")
    if exclude_current:
        hist = F.when(F.col("epi_year") != F.col("_current_year"), hist)
    with_base = weekly.withColumns(
        {"_m": F.avg(hist).over(w), "_s": (F.max(hist).over(w) - F.min(hist).over(w)) / F.lit(4.0)}
    )
    upper2 = F.col("_m") + F.lit(moderate) * F.col("_s")
    upper3 = F.col("_m") + F.lit(high) * F.col("_s")
    cc = F.col("case_count")
    return with_base.where(F.col("epi_year") == F.col("_current_year")).select(
        "disease_name", "epi_year", "epi_week_num",
        cc.alias("current_count"),
        F.round("_m", 1).alias("historical_mean"),
        F.round(upper2, 1).alias("alert_threshold_2sd"),
        F.round(upper3, 1).alias("alert_threshold_3sd"),
        F.when(cc > upper3, HIGH_ALERT).when(cc > upper2, ALERT).otherwise(WITHIN_RANGE).alias("alert_status"),
    )


def outbreak_clusters(cases: DataFrame) -> DataFrame:
    """Cases by disease, jurisdiction and outbreak association with the share of the disease."""
    cells = (
        cases.where(F.col("outbreak_associated").isNotNull())
        .groupBy("disease_name", "jurisdiction_id", "outbreak_associated")
        .agg(F.count("*").alias("case_count"))
    )
    return cells.withColumn("pct_of_disease", share_of("case_count", "disease_name"))


def iso_week_monday(year: Column, week: Column) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year`` (January 4 is always in week 1)."""
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    return F.date_add(F.date_sub(jan4, F.weekday(jan4)), (week - 1) * 7)


def filled_weekly_series(weekly: DataFrame) -> DataFrame:
    """Zero-filled weekly series: ``disease_name, week_start, case_count``.

    ``weekly`` has ``disease_name, epi_year, epi_week_num, case_count``. The
    spine runs over every ISO week between the earliest and the latest week
    of any disease, for each disease with a count; it is generated per
    disease with ``sequence`` + ``explode`` (one row per output week) rather
    than by joining diseases to weeks.
    """
    series = weekly.select(
        "disease_name", iso_week_monday(F.col("epi_year"), F.col("epi_week_num")).alias("week_start"), "case_count"
    )
    per_disease = series.groupBy("disease_name").agg(F.min("week_start").alias("_lo"), F.max("week_start").alias("_hi"))
    everyone = Window.partitionBy()
    bounds = per_disease.select(
        "disease_name", F.min("_lo").over(everyone).alias("_first"), F.max("_hi").over(everyone).alias("_last")
    )
    spine = bounds.select(
        "disease_name", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    return spine.join(series, ["disease_name", "week_start"], "left").withColumn(
        "case_count", F.coalesce("case_count", F.lit(0).cast("bigint"))
    )


def rolling_alerts(weekly: DataFrame, weeks: int = 4, multiplier: float = 2.0) -> DataFrame:
    """Alert when a week's count exceeds ``multiplier`` x the mean of the previous
    ``weeks`` weeks of the zero-filled series; the mean is null until ``weeks`` precede."""
    filled = filled_weekly_series(weekly)
    w = Window.partitionBy("disease_name").orderBy("week_start").rowsBetween(-weeks, -1)
    mean = F.when(F.count("case_count").over(w) == weeks, F.avg("case_count").over(w))
    return filled.withColumn("rolling_mean", mean).select(
        "disease_name",
        iso_week_year_of("week_start").alias("epi_year"),
        F.weekofyear("week_start").cast("int").alias("epi_week_num"),
        "case_count",
        "rolling_mean",
        F.coalesce(F.col("case_count") > F.lit(multiplier) * F.col("rolling_mean"), F.lit(False)).alias("alert"),
    )


def iso_week_year_of(d: str) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), F.col(d)).cast("int")
