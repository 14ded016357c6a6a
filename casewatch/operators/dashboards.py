"""Tables that feed dashboards: the daily workload and totals with all subtotals.

Both reduce cases and contacts to counts per jurisdiction before anything
else; what follows works on a number of rows that the calendar and the
code lists bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_INVESTIGATION = ("Open", "In Progress")
CUBE_DIMENSIONS = ("report_year", "disease_name", "region", "age_group")
ALL_DAYS = 4_000_000  # more days than there are between any two dates of four-digit years


def _steps(periods: DataFrame, key: str, measure: str) -> DataFrame:
    """Change of ``measure`` per key and day: up on a period's ``first`` day, down on the day ``behind`` its last."""
    ends = F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("step")), F.struct(F.col("behind").alias("day"), F.lit(-1).alias("step"))
    )
    steps = periods.select(key, F.explode(ends).alias("e")).where("e.day is not null")
    return steps.groupBy(key, "e.day").agg(F.sum("e.step").alias(measure))


def daily_workload(cases: DataFrame, contacts: DataFrame) -> DataFrame:
    """Open investigations and monitored contacts per jurisdiction and day.

    An investigation is open from its report to the day before it closes;
    without a closing date, for good if it is still worked on, else never. A
    contact is monitored for its number of days from the contact date. Days
    run from the first to the last report date, zeros included.
    """
    closes = F.col("close_date")
    open_ = cases.where(closes.isNull() & F.col("investigation_status").isin(*OPEN_INVESTIGATION) | (F.col("report_date") < closes))
    investigations = _steps(
        open_.where(F.col("report_date").isNotNull()).select("jurisdiction_id", F.col("report_date").alias("first"), closes.alias("behind")),
        "jurisdiction_id", "open_investigations",
    )

    days = F.least(F.ceil("days_monitored"), F.lit(ALL_DAYS)).cast("int")
    monitored = contacts.where("case_id is not null and contact_date is not null and days_monitored > 0").select(
        "case_id", F.col("contact_date").alias("first"), F.date_add("contact_date", days).alias("behind")
    )
    per_case = _steps(monitored, "case_id", "contacts_monitored")
    monitoring = per_case.join(cases.select("case_id", "jurisdiction_id"), "case_id")

    reported = cases.groupBy("jurisdiction_id").agg(F.min("report_date").alias("a"), F.max("report_date").alias("b"))
    everywhere = Window.partitionBy()
    calendar = reported.select("jurisdiction_id", F.min("a").over(everywhere).alias("a"), F.max("b").over(everywhere).alias("b")).select(
        "jurisdiction_id", F.explode(F.sequence("a", "b")).alias("day"), F.lit(True).alias("listed")
    )

    changes = (
        calendar.unionByName(investigations, allowMissingColumns=True)
        .unionByName(monitoring.drop("case_id"), allowMissingColumns=True)
        .where(F.col("jurisdiction_id").isNotNull())
        .groupBy("jurisdiction_id", "day")
        .agg(F.max("listed").alias("listed"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("open_investigations", "contacts_monitored")])
    )
    so_far = Window.partitionBy("jurisdiction_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def running(measure: str) -> Column:
        return F.sum(measure).over(so_far).alias(measure)

    totals = changes.select("jurisdiction_id", "day", "listed", running("open_investigations"), running("contacts_monitored"))
    return totals.where("listed").drop("listed")


def dashboard_cube(cases: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Case, hospitalization and death totals for every subset of the four dimensions.

    ``level`` names the dimensions of a row, so that a null value of a
    dimension can be told from a subtotal over it.
    """
    cells = cases.groupBy("jurisdiction_id", F.year("report_date").cast("int").alias("report_year"), "disease_name", "age_group").agg(
        F.count("*").alias("case_count"),
        F.count_if(F.col("hospitalized") == "Y").alias("hospitalized_count"),
        F.count_if(F.col("died") == "Y").alias("death_count"),
    )
    placed = cells.join(jurisdictions.select("jurisdiction_id", "region"), "jurisdiction_id", "left")
    counts = ("case_count", "hospitalized_count", "death_count")
    totals = placed.cube(*CUBE_DIMENSIONS).agg(
        F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in CUBE_DIMENSIONS]).alias("level"),
        *[F.sum(c).alias(c) for c in counts],
        F.count_distinct("jurisdiction_id").alias("reporting_jurisdictions"),
    )
    return totals.select("level", *CUBE_DIMENSIONS, *counts, "reporting_jurisdictions")
