"""How many people each case infects, from weekly counts and the time between linked cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.dates import iso_week, iso_week_year


def serial_intervals(cases: DataFrame, links: DataFrame) -> DataFrame:
    """``(disease_name, days, share)``: how the days from a case's report to that of a case it led to are distributed.

    ``links`` has each pair ``(a, b)`` once. Pairs of different diseases and
    intervals of less than a day do not count.
    """
    first = cases.select(F.col("case_id").alias("a"), "disease_name", F.col("report_date").alias("reported"))
    then = cases.select(F.col("case_id").alias("b"), "disease_name", F.col("report_date").alias("led_to"))
    days = links.join(first, "a").join(then, ["b", "disease_name"]).select("disease_name", F.date_diff("led_to", "reported").alias("days"))
    counted = days.where("days >= 1").groupBy("disease_name", "days").agg(F.count("*").alias("n"))
    return counted.select("disease_name", "days", (F.col("n") / F.sum("n").over(Window.partitionBy("disease_name"))).alias("share"))


def reproduction_number(cases: DataFrame, intervals: DataFrame) -> DataFrame:
    """Cases, infectious pressure and people infected by each case, per disease and ISO week.

    The pressure of a day is what the cases of earlier days should cause on it
    by the ``intervals`` of :func:`serial_intervals` if each infected one
    person (the renewal equation). Imported cases add to the pressure but were
    not caused by it. Diseases without any interval have no rows.

    Cases are counted by disease and day before anything is joined, so the
    joins grow with the time covered and not with the number of cases.
    """
    days = (
        cases.where("disease_name is not null and report_date is not null")
        .groupBy("disease_name", "report_date")
        .agg(F.count("*").alias("n"), F.count_if(~F.col("imported_flag").eqNullSafe("Y")).alias("n_local"))
    )
    monday = F.date_trunc("week", "day").cast("date")
    counts = days.withColumnRenamed("report_date", "day").groupBy("disease_name", monday.alias("week")).agg(F.sum("n").alias("n"), F.sum("n_local").alias("n_local"))
    caused = days.join(intervals, "disease_name").select("disease_name", F.date_add("report_date", F.col("days")).alias("day"), (F.col("n") * F.col("share")).alias("expected"))
    pressure = caused.groupBy("disease_name", monday.alias("week")).agg(F.sum("expected").alias("infectious_pressure"))
    spans = counts.join(intervals, "disease_name", "left_semi").groupBy("disease_name").agg(F.min("week").alias("first"), F.max("week").alias("last"))
    weeks = spans.select("disease_name", F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week"))
    rows = weeks.join(counts, ["disease_name", "week"], "left").join(pressure, ["disease_name", "week"], "left").na.fill(0, ["n", "n_local", "infectious_pressure"])
    return rows.select(
        "disease_name", iso_week_year("week").alias("epi_year"), iso_week("week").alias("epi_week_num"),
        F.col("n").alias("case_count"), F.col("n_local").alias("local_cases"), "infectious_pressure",
        F.when(F.col("infectious_pressure") > 0, F.col("n_local") / F.col("infectious_pressure")).alias("reproduction_number"),
    )
