"""Case-level data for public use, in which no small group of cases can be singled out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.sources.workspace import stored

IDENTIFYING = ("disease_name", "report_month", "jurisdiction_id", "age_group", "sex", "race_ethnicity")
OUTCOMES = ("hospitalized", "icu_admission", "died")
SMALLEST_GROUP = 11


def withheld_columns(combinations: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Add to each combination of identifying values, with its number of cases ``n``, how many of the last columns to withhold.

    A combination is released at the first step at which at least ``smallest``
    of the cases not released before share its remaining values. Null if it
    never is. All cases of a combination share that fate, so the steps run on
    combinations and not on cases.
    """
    level = F.when(F.col("n") >= smallest, 0)
    found = combinations.withColumn("withheld_columns", level)
    for withheld in range(1, len(IDENTIFYING)):
        alike = Window.partitionBy(*IDENTIFYING[:-withheld])
        left = F.sum(F.when(F.col("withheld_columns").isNull(), F.col("n"))).over(alike)
        found = found.withColumn("left", left).withColumn("withheld_columns", F.coalesce("withheld_columns", F.when(F.col("left") >= smallest, withheld)))
    return found.drop("left")


def public_use_release(cases: DataFrame, folder: str, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """One row per released case: identifying values, those withheld null, and outcomes.

    Null counts as a value. Cases that would stand out even by their disease
    alone are left out. ``folder`` takes the table of combinations, which is
    written first so that a very common one can be split in the join.
    """
    rows = cases.select(F.date_format("report_date", "yyyy-MM").alias("report_month"), *(c for c in IDENTIFYING if c != "report_month"), *OUTCOMES)
    levels = stored(withheld_columns(rows.groupBy(*IDENTIFYING).agg(F.count("*").alias("n")), smallest), folder, "combinations")
    levels = levels.where("withheld_columns is not null").select(F.struct(*IDENTIFYING).alias("values"), "withheld_columns")
    same = F.lit(True)
    for name in IDENTIFYING:
        same = same & rows[name].eqNullSafe(levels["values"][name])
    shown = [
        F.when(F.col("withheld_columns") < len(IDENTIFYING) - place, F.col(name)).alias(name) for place, name in enumerate(IDENTIFYING)
    ]
    return rows.join(levels, same).select(*shown, "withheld_columns", *OUTCOMES)
