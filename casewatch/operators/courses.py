"""How investigations and outbreaks run over time: survival curves and episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_INVESTIGATION = ("Open", "In Progress")
CLOSED_INVESTIGATION = ("Complete", "Closed")
EPISODE_GAP_DAYS = 14


def time_to_close_survival(cases: DataFrame) -> DataFrame:
    """Share of investigations still open after each number of days, per disease (Kaplan-Meier estimate).

    Investigations that are still open count as at risk up to the latest date
    in ``cases``. Cases are reduced to one row for each disease and duration
    before any window runs.
    """
    latest = cases.agg(F.greatest(F.max("report_date"), F.max("close_date"))).first()[0]
    closed = F.col("investigation_status").isin(*CLOSED_INVESTIGATION) & F.col("days_to_close").isNotNull()
    still_open = F.col("investigation_status").isin(*OPEN_INVESTIGATION) & F.col("report_date").isNotNull()
    open_days = F.date_diff(F.lit(latest).cast("date"), "report_date").cast("double")
    durations = (
        cases.where(F.col("disease_name").isNotNull() & (closed | still_open))
        .groupBy("disease_name", F.when(closed, F.col("days_to_close")).otherwise(open_days).alias("days"))
        .agg(F.count("*").alias("n"), F.count_if(closed).alias("closed_cases"))
    )
    by_days = Window.partitionBy("disease_name").orderBy("days")
    at_risk = F.sum("n").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = durations.withColumn("at_risk", at_risk).where("closed_cases > 0")
    share = F.product(1 - F.col("closed_cases") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.select("disease_name", "days", "at_risk", "closed_cases", share.alias("share_open"))


def outbreak_episodes(cases: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Episodes of outbreak-associated cases per disease and jurisdiction.

    An episode goes on while each report is at most ``gap_days`` after the one
    before. Reports are counted by day first, so the sessions of a very common
    disease are built from one row a day.
    """
    latest = cases.agg(F.max("report_date")).first()[0]
    place = ["disease_name", "jurisdiction_id"]
    days = (
        cases.where("outbreak_associated = 'Y'").dropna(subset=["report_date", *place])
        .groupBy(*place, "report_date")
        .agg(F.count("*").alias("n"), F.count_if(F.col("hospitalized") == "Y").alias("n_hospitalized"), F.count_if(F.col("died") == "Y").alias("n_died"))
    )
    session = F.session_window(F.col("report_date").cast("timestamp_ntz"), f"{gap_days} days")  # a report right at the end of the gap still belongs to it
    episodes = days.groupBy(*place, session).agg(
        F.min("report_date").alias("episode_start"), F.max("report_date").alias("episode_end"), F.sum("n").alias("case_count"),
        F.sum("n_hospitalized").alias("hospitalized_count"), F.sum("n_died").alias("death_count"),
    )
    ongoing = F.date_diff(F.lit(latest).cast("date"), "episode_end") <= gap_days
    return episodes.drop("session_window").withColumn("is_ongoing", ongoing)
