"""Descriptive statistics over cleaned cases: frequency tables, two-way
tables, association tests and grouped quantiles.

Each table is aggregated first; percentages and cumulative columns are
windows over the aggregated levels or cells, never over case rows.

Quartiles follow the rule "if n*p is a whole number j, the mean of x_j and
x_(j+1), else x at the next whole number above n*p". It equals the mean of
``percentile_disc(p)`` ascending and ``percentile_disc(1 - p)`` descending,
which are exact, partially aggregated, and keep one counter per distinct
value of a group (durations and scores have few).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.stats import chi2_upper_tail
from casewatch.operators.metrics import finished_with_duration

FREQUENCY_FIELDS = ("report_date", "onset_date", "age_group", "sex", "race_ethnicity", "hospitalized", "died")


def quantile_between(value: str, p: float) -> Column:
    """Quantile by the averaging rule (see module docstring); exact."""
    lo = F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{value}`)")
    hi = F.expr(f"percentile_disc({1 - p}) WITHIN GROUP (ORDER BY `{value}` DESC)")
    return (lo + hi) / F.lit(2.0)


def summary_aggs(value: str) -> list[Column]:
    v = F.col(value)
    return [
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        quantile_between(value, 0.5).alias("median"),
        F.stddev_samp(v).alias("std"),
        F.min(v).cast("double").alias("min"),
        quantile_between(value, 0.25).alias("p25"),
        quantile_between(value, 0.75).alias("p75"),
        F.max(v).cast("double").alias("max"),
    ]


def grouped_statistics(df: DataFrame, value: str, by: str) -> DataFrame:
    """n, mean, median, sample std, min, quartiles, max of ``value`` per non-null ``by``.

    Null values are left out; a class whose values are all null has n 0.
    """
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(*summary_aggs(value))


def close_time_statistics(cases: DataFrame) -> DataFrame:
    """Days-to-close statistics per disease over finished investigations."""
    return grouped_statistics(finished_with_duration(cases), "days_to_close", "disease_name")


def observed_missing_counts(cases: DataFrame, value: str = "completeness_score") -> DataFrame:
    """Present and missing counts of one column."""
    return cases.agg(F.count(value).alias("n"), F.count_if(F.col(value).isNull()).alias("nmiss"))


def _cumulative(df: DataFrame, partition: Sequence[str], order: Column, total: Column) -> DataFrame:
    running = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns(
        {
            "percent": F.col("frequency") * F.lit(100.0) / total,
            "cumulative_frequency": F.sum("frequency").over(running),
        }
    ).withColumn("cumulative_percent", F.col("cumulative_frequency") * F.lit(100.0) / total)


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Frequency, percent and cumulative columns per non-null level, in code-point order."""
    levels = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("frequency"))
    total = F.sum("frequency").over(Window.partitionBy())
    out = _cumulative(levels, [], F.col(column).asc(), total)
    return out.select(column, "frequency", "percent", "cumulative_frequency", "cumulative_percent")


def frequency_with_missing(df: DataFrame, fields: Sequence[str] = FREQUENCY_FIELDS) -> DataFrame:
    """Frequencies of every level of several fields in one scan; null is a level, listed first.

    The fields are unpivoted to (field, level) text pairs and aggregated
    together, so the table is read once whatever the number of fields.
    """
    as_text = df.select(*[F.col(f).cast("string").alias(f) for f in fields])
    long = as_text.unpivot([], list(fields), "field", "level")
    levels = long.groupBy("field", "level").agg(F.count("*").alias("frequency"))
    total = F.sum("frequency").over(Window.partitionBy("field"))
    out = _cumulative(levels, ["field"], F.col("level").asc_nulls_first(), total)
    return out.select("field", "level", "frequency", "percent", "cumulative_frequency", "cumulative_percent")


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Observed cells of ``row`` x ``col`` with cell, row and column percentages and margins.

    Rows with a null in either variable are left out.
    """
    cells = (
        df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
        .groupBy(row, col)
        .agg(F.count("*").alias("frequency"))
    )
    row_total = F.sum("frequency").over(Window.partitionBy(row))
    col_total = F.sum("frequency").over(Window.partitionBy(col))
    total = F.sum("frequency").over(Window.partitionBy())
    return cells.withColumns({"row_total": row_total, "col_total": col_total, "_n": total}).select(
        row, col, "frequency",
        (F.col("frequency") * F.lit(100.0) / F.col("_n")).alias("percent"),
        (F.col("frequency") * F.lit(100.0) / F.col("row_total")).alias("row_percent"),
        (F.col("frequency") * F.lit(100.0) / F.col("col_total")).alias("col_percent"),
        "row_total", "col_total",
    )


def chi_square(df: DataFrame, row: str = "age_group", col: str = "sex") -> DataFrame:
    """Pearson, likelihood-ratio and Mantel-Haenszel chi-square tests of ``row`` x ``col``.

    Only observed cells are needed: with expected counts E from the margins,
    sum over all cells of (O - E)^2 / E equals sum over observed cells of
    O^2 / E minus n, and unobserved cells add nothing to the other sums.
    Level positions for Mantel-Haenszel are ranks in code-point order.
    """
    cells = (
        df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
        .groupBy(row, col)
        .agg(F.count("*").alias("o"))
    )
    everyone = Window.partitionBy()
    cells = cells.withColumns(
        {
            "_r": F.sum("o").over(Window.partitionBy(row)),
            "_c": F.sum("o").over(Window.partitionBy(col)),
            "_n": F.sum("o").over(everyone),
            "_i": F.dense_rank().over(Window.orderBy(row)),
            "_j": F.dense_rank().over(Window.orderBy(col)),
        }
    )
    o, i, j = F.col("o").cast("double"), F.col("_i").cast("double"), F.col("_j").cast("double")
    e = F.col("_r").cast("double") * F.col("_c") / F.col("_n")
    sums = cells.agg(
        F.first("_n").cast("double").alias("n"),
        F.sum(o * o / e).alias("s_o2e"),
        F.sum(o * F.log(o / e)).alias("s_olog"),
        F.max("_i").alias("rows"),
        F.max("_j").alias("cols"),
        F.sum(o * i).alias("si"),
        F.sum(o * j).alias("sj"),
        F.sum(o * i * i).alias("sii"),
        F.sum(o * j * j).alias("sjj"),
        F.sum(o * i * j).alias("sij"),
    )
    n = F.col("n")
    chi = F.col("s_o2e") - n
    cov = F.col("sij") - F.col("si") * F.col("sj") / n
    var_i = F.col("sii") - F.col("si") * F.col("si") / n
    var_j = F.col("sjj") - F.col("sj") * F.col("sj") / n
    r = F.try_divide(cov, F.sqrt(var_i * var_j))
    stats = sums.select(
        chi.alias("chi_square"),
        ((F.col("rows") - 1) * (F.col("cols") - 1)).cast("int").alias("chi_df"),
        (F.lit(2.0) * F.col("s_olog")).alias("lr_chi_square"),
        ((n - 1) * r * r).alias("mh_chi_square"),
        F.lit(1).alias("mh_df"),
        n.alias("_n"),
        F.least(F.col("rows") - 1, F.col("cols") - 1).alias("_k"),
    )
    return stats.select(
        "chi_square", "chi_df",
        chi2_upper_tail("chi_square", "chi_df").alias("chi_p"),
        "lr_chi_square",
        chi2_upper_tail("lr_chi_square", "chi_df").alias("lr_p"),
        "mh_chi_square", "mh_df",
        chi2_upper_tail("mh_chi_square", F.col("mh_df").cast("double")).alias("mh_p"),
        F.sqrt(F.col("chi_square") / F.col("_n")).alias("phi"),
        F.sqrt(F.col("chi_square") / (F.col("chi_square") + F.col("_n"))).alias("contingency_coefficient"),
        F.sqrt(F.try_divide(F.col("chi_square"), F.col("_n") * F.col("_k"))).alias("cramers_v"),
    )


REPORT_COLUMNS = ("section", "table_name", "row_variable", "row_level", "column_variable", "column_level", "statistic", "value")


def _long(df: DataFrame, section: str, table: str, row_var, row_col, col_var, col_col, stats) -> DataFrame:
    """Reshape one statistics table to the report's long layout."""
    def level(c):
        return F.col(c).cast("string") if c else F.lit(None).cast("string")

    base = df.select(
        level(row_col).alias("row_level"), level(col_col).alias("column_level"),
        *[F.col(s).cast("double").alias(s) for s in stats],
    )
    long = base.unpivot(["row_level", "column_level"], list(stats), "statistic", "value")
    return long.select(
        F.lit(section).alias("section"), F.lit(table).alias("table_name"),
        F.lit(row_var).cast("string").alias("row_variable"), "row_level",
        F.lit(col_var).cast("string").alias("column_variable"), "column_level", "statistic", "value",
    )


FREQ_STATS = ("frequency", "percent", "cumulative_frequency", "cumulative_percent")
CROSS_STATS = ("frequency", "percent", "row_percent", "col_percent")
SUMMARY_STATS = ("n", "mean", "median", "std", "min", "p25", "p75", "max")
CHI_STATS = ("chi_square", "chi_df", "chi_p", "lr_chi_square", "lr_p", "mh_chi_square", "mh_df", "mh_p", "phi",
             "contingency_coefficient", "cramers_v")


def descriptive_report(cases: DataFrame) -> DataFrame:
    """Descriptive surveillance and data-quality report in one long table.

    Frequency tables (disease; status of finished investigations; seven
    fields with missing as a level), two-way tables (disease by year,
    hospitalization and death; age group by sex), association tests of age
    group and sex, grouped statistics (score and days to close by disease,
    score by jurisdiction) and the present/missing count of the score.
    """
    parts = [
        _long(frequency_table(cases, "disease_name"), "frequency", "disease_name", "disease_name", "disease_name",
              None, None, FREQ_STATS),
        _long(frequency_table(cases.where(F.col("days_to_close").isNotNull()), "investigation_status"), "frequency",
              "investigation_status_with_duration", "investigation_status", "investigation_status", None, None,
              FREQ_STATS),
        frequency_with_missing(cases).select(
            F.lit("frequency_with_missing").alias("section"), F.lit("key_fields").alias("table_name"),
            F.col("field").alias("row_variable"), F.col("level").alias("row_level"),
            F.lit(None).cast("string").alias("column_variable"), F.lit(None).cast("string").alias("column_level"),
            "frequency", "percent", "cumulative_frequency", "cumulative_percent",
        ).unpivot(list(REPORT_COLUMNS[:6]), [F.col(s).cast("double").alias(s) for s in FREQ_STATS], "statistic", "value"),
    ]
    for row, col in (("disease_name", "epi_year"), ("disease_name", "hospitalized"), ("disease_name", "died"),
                     ("age_group", "sex")):
        parts.append(_long(crosstab(cases, row, col), "crosstab", f"{row}_by_{col}", row, row, col, col, CROSS_STATS))
    parts.append(_long(chi_square(cases, "age_group", "sex"), "association", "age_group_by_sex", "age_group", None,
                       "sex", None, CHI_STATS))
    for value, by in (("completeness_score", "disease_name"), ("days_to_close", "disease_name"),
                      ("completeness_score", "jurisdiction_id")):
        parts.append(_long(grouped_statistics(cases, value, by), "grouped_statistics", f"{value}_by_{by}", by, by,
                           None, None, SUMMARY_STATS))
    parts.append(_long(observed_missing_counts(cases), "observed_missing", "completeness_score", None, None, None,
                       None, ("n", "nmiss")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
