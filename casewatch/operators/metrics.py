"""Surveillance aggregates over cleaned cases: weekly series, yearly and
jurisdiction summaries, timeliness, severity, completeness grades.

Every operator aggregates first (partial aggregation before the shuffle) and
runs its windows on the aggregated rows, whose number is bounded by
diseases x weeks or jurisdictions x years, never by the number of cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.codes import FINISHED_INVESTIGATION
from casewatch.functions.dates import parse_date
from casewatch.functions.rates import pct
from casewatch.operators.enrich import contact_rollup_per_case

GREEN, YELLOW = 95.0, 85.0


def completeness_grade(mean_col) -> F.Column:
    """GREEN at >= 95, YELLOW at >= 85, else RED (a null mean too)."""
    return F.when(mean_col >= GREEN, "GREEN").when(mean_col >= YELLOW, "YELLOW").otherwise("RED")


def _is_y(c: str):
    return F.col(c) == "Y"


def weekly_case_counts(cases: DataFrame) -> DataFrame:
    """Dated cases per disease and ISO week with severity rates and change
    from the previous observed week of the same disease (however far back)."""
    weekly = (
        cases.where(F.col("epi_week_label").isNotNull() & F.col("disease_name").isNotNull())
        .groupBy("epi_year", "epi_week_num", "epi_week_label", "disease_name")
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(F.col("case_status") == "Confirmed").alias("confirmed_cases"),
            F.count_if(_is_y("hospitalized")).alias("hospitalized_count"),
            F.count_if(_is_y("died")).alias("death_count"),
        )
    )
    w = Window.partitionBy("disease_name").orderBy("epi_year", "epi_week_num")
    prior = F.lag("case_count").over(w)
    return (
        weekly.withColumn("prior_week_count", prior)
        .withColumn("wow_change", F.col("case_count") - F.col("prior_week_count"))
        .select(
            "epi_year", "epi_week_num", "epi_week_label", "disease_name",
            "case_count", "confirmed_cases", "hospitalized_count", "death_count",
            pct("death_count", "case_count").alias("case_fatality_rate"),
            pct("hospitalized_count", "case_count").alias("hospitalization_rate"),
            "prior_week_count", "wow_change",
            pct("wow_change", "prior_week_count").alias("wow_pct_change"),
        )
    )


def weekly_change(cases: DataFrame) -> DataFrame:
    """Weekly counts with fatality and change from the prior observed week;
    a missing prior counts as zero in the change."""
    weekly = (
        cases.where(F.col("epi_week_label").isNotNull())
        .groupBy("disease_name", "epi_year", "epi_week_num", "epi_week_label")
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(_is_y("hospitalized")).alias("hosp_count"),
            F.count_if(_is_y("died")).alias("death_count"),
        )
    )
    w = Window.partitionBy("disease_name").orderBy("epi_year", "epi_week_num")
    return weekly.withColumn("prior_week_count", F.lag("case_count").over(w)).select(
        "disease_name", "epi_week_label", "case_count", "hosp_count", "death_count",
        pct("death_count", "case_count").alias("cfr"),
        "prior_week_count",
        (F.col("case_count") - F.coalesce("prior_week_count", F.lit(0))).alias("wow_change"),
    )


def weekly_summary(cases: DataFrame) -> DataFrame:
    """Weekly cases, hospitalizations, deaths and unrounded mean completeness."""
    return (
        cases.where(F.col("epi_week_label").isNotNull())
        .groupBy(F.col("epi_year"), F.col("epi_week_num").alias("epi_week"), F.col("disease_name"))
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(_is_y("hospitalized")).alias("hospitalized_count"),
            F.count_if(_is_y("died")).alias("death_count"),
            F.avg("completeness_score").alias("avg_completeness"),
        )
    )


def disease_year_summary(cases: DataFrame) -> DataFrame:
    """Per disease and calendar report year: counts, fatality, share confirmed."""
    return (
        cases.where(F.col("report_date").isNotNull())
        .groupBy("disease_name", F.year("report_date").cast("int").alias("report_year"))
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(_is_y("hospitalized")).alias("hospitalized"),
            F.count_if(_is_y("died")).alias("deaths"),
            F.count_if(F.col("case_status") == "Confirmed").alias("_confirmed"),
        )
        .select(
            "disease_name", "report_year", "case_count", "hospitalized", "deaths",
            pct("deaths", "case_count").alias("case_fatality_rate"),
            pct("_confirmed", "case_count").alias("pct_confirmed"),
        )
    )


def share_of(count_col: str, *partition: str):
    """``count_col`` as a percentage of its partition total (a window on aggregated rows)."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return pct(F.col(count_col), F.sum(count_col).over(w))


def demographic_distribution(cases: DataFrame) -> DataFrame:
    """Cases by disease, age group and sex with each cell's share of its disease."""
    cells = (
        cases.where(F.col("age_group").isNotNull() & F.col("sex").isNotNull())
        .groupBy("disease_name", "age_group", "sex")
        .agg(F.count("*").alias("case_count"))
    )
    return cells.withColumn("pct_of_disease", share_of("case_count", "disease_name"))


def jurisdiction_summary(cases: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Per jurisdiction, calendar year and disease: counts, completeness, incidence.

    Aggregates before joining the (broadcast) jurisdiction attributes.
    """
    agg = (
        cases.withColumn("report_year", F.year("report_date").cast("int"))
        .where(F.col("jurisdiction_id").isNotNull() & F.col("disease_name").isNotNull() & F.col("report_year").isNotNull())
        .groupBy("jurisdiction_id", "report_year", "disease_name")
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(_is_y("hospitalized")).alias("hospitalized_count"),
            F.count_if(_is_y("died")).alias("death_count"),
            F.count_if(F.col("case_status") == "Confirmed").alias("confirmed_count"),
            F.round(F.avg("completeness_score"), 1).alias("completeness_mean"),
        )
    )
    dim = jurisdictions.select("jurisdiction_id", "jurisdiction_name", "region", "population_2022")
    return agg.join(dim, "jurisdiction_id", "left").select(
        "jurisdiction_id", "report_year", "disease_name", "case_count", "hospitalized_count",
        "death_count", "confirmed_count", "completeness_mean", "jurisdiction_name", "region",
        "population_2022",
        pct("case_count", "population_2022", digits=2, scale=100_000).alias("incidence_per_100k"),
    )


def incidence_ranking(cases: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Known jurisdictions ranked within each calendar year by incidence per 100,000."""
    agg = (
        cases.where(F.col("report_date").isNotNull())
        .groupBy("jurisdiction_id", F.year("report_date").cast("int").alias("report_year"))
        .agg(F.count("*").alias("case_count"))
    )
    dim = jurisdictions.select("jurisdiction_id", "jurisdiction_name", "region", "population_2022")
    joined = agg.join(dim, "jurisdiction_id", "inner")
    rate = F.try_divide(F.col("case_count") * F.lit(100_000), F.col("population_2022")).cast("double")
    w = Window.partitionBy("report_year").orderBy(F.desc_nulls_last("_rate"))
    return joined.withColumn("_rate", rate).select(
        "jurisdiction_id", "jurisdiction_name", "region", "population_2022", "report_year", "case_count",
        F.round("_rate", 1).alias("incidence_per_100k"),
        F.rank().over(w).cast("int").alias("incidence_rank"),
    )


def finished_with_duration(cases: DataFrame) -> DataFrame:
    """Complete or Closed investigations with a supplied days_to_close."""
    return cases.where(
        F.col("investigation_status").isin(*FINISHED_INVESTIGATION) & F.col("days_to_close").isNotNull()
    )


def investigation_timeliness(cases: DataFrame) -> DataFrame:
    """Days to close per disease and jurisdiction against 7 and 21 day targets, worst first."""
    d = F.col("days_to_close")
    return (
        finished_with_duration(cases)
        .groupBy("disease_name", "jurisdiction_id")
        .agg(
            F.count("*").alias("total_cases"),
            F.round(F.avg(d), 1).alias("avg_days_to_close"),
            F.count_if(d <= 7).alias("closed_7d"),
            F.count_if(d <= 21).alias("closed_21d"),
            F.count_if(d > 21).alias("exceeded_21d"),
        )
        .withColumn("pct_meeting_target", pct("closed_21d", "total_cases"))
        .orderBy(F.asc_nulls_last("pct_meeting_target"), F.desc("total_cases"), "disease_name", "jurisdiction_id")
    )


SEVERITY_FATAL = "4 — Fatal"
SEVERITY_ICU = "3 — ICU"
SEVERITY_HOSPITALIZED = "2 — Hospitalized"
SEVERITY_NOT_HOSPITALIZED = "1 — Not Hospitalized"


def severity_tier():
    """First match of died, ICU, hospitalized; everything else (nulls too) tier 1."""
    return (
        F.when(_is_y("died"), SEVERITY_FATAL)
        .when(_is_y("icu_admission"), SEVERITY_ICU)
        .when(_is_y("hospitalized"), SEVERITY_HOSPITALIZED)
        .otherwise(SEVERITY_NOT_HOSPITALIZED)
    )


def severity_tiers(cases: DataFrame) -> DataFrame:
    """Each disease's cases over four severity tiers, with share and mean age."""
    cells = cases.groupBy("disease_name", severity_tier().alias("severity_tier")).agg(
        F.count("*").alias("case_count"), F.round(F.avg("age_years"), 1).alias("mean_age")
    )
    return cells.select(
        "disease_name", "severity_tier", "case_count",
        share_of("case_count", "disease_name").alias("pct_of_disease"), "mean_age",
    )


def source_distribution(cases: DataFrame) -> DataFrame:
    """Per reporting feed: cases, share of all, mean completeness, missing report dates."""
    agg = cases.groupBy("data_source").agg(
        F.count("*").alias("case_count"),
        F.round(F.avg("completeness_score"), 1).alias("avg_completeness"),
        F.count_if(F.col("report_date").isNull()).alias("missing_report_date"),
    )
    return agg.select(
        "data_source", "case_count", share_of("case_count").alias("pct_of_total"),
        "avg_completeness", "missing_report_date",
    ).orderBy(F.desc("case_count"), F.asc_nulls_first("data_source"))


def completeness_status(cases: DataFrame) -> DataFrame:
    """Grade each jurisdiction's completeness on its unrounded mean score."""
    agg = cases.groupBy("jurisdiction_id").agg(
        F.count("*").alias("total_records"),
        F.avg("completeness_score").alias("_mean"),
        F.count_if(F.col("onset_date").isNull()).alias("_no_onset"),
        F.count_if(F.col("race_ethnicity").isNull()).alias("_no_race"),
    )
    return agg.select(
        "jurisdiction_id", "total_records",
        F.round("_mean", 1).alias("avg_completeness_score"),
        pct("_no_onset", "total_records").alias("pct_missing_onset"),
        pct("_no_race", "total_records").alias("pct_missing_race"),
        completeness_grade(F.col("_mean")).alias("completeness_status"),
    ).orderBy(F.asc_nulls_first("avg_completeness_score"), F.asc_nulls_first("jurisdiction_id"))


def jurisdiction_completeness(first_reports: DataFrame) -> DataFrame:
    """Per jurisdiction over deduplicated raw reports: case count, mean score,
    and raw (text) report and onset dates that are null.

    Reads the deduplicated feed *before* date parsing, so unparseable text is
    not counted as missing.
    """
    return first_reports.groupBy("jurisdiction_id").agg(
        F.count("case_id").alias("total_records"),
        F.round(F.avg("completeness_score"), 1).alias("avg_completeness_score"),
        F.count_if(F.col("report_date").isNull()).alias("missing_report_date"),
        F.count_if(F.col("onset_date").isNull()).alias("missing_onset_date"),
    )


ALERT_DROP = "ALERT — Completeness Drop"
WITHIN_RANGE = "Within Expected Range"


def completeness_trend(cases: DataFrame, drop_points: float = 5.0) -> DataFrame:
    """Weekly mean completeness, change from the previous week and a drop alert.

    Weeks are keyed by calendar report year, ISO week and label; the lag runs
    over the whole (aggregated) series, which has one row per week.
    """
    weekly = (
        cases.where(F.col("epi_week_label").isNotNull())
        .groupBy(F.year("report_date").cast("int").alias("report_year"), "epi_week_num", "epi_week_label")
        .agg(
            F.count("*").alias("total_records"),
            F.round(F.avg("completeness_score"), 1).alias("avg_completeness"),
            F.count_if(F.col("completeness_score") >= 90).alias("n_highly_complete"),
        )
    )
    w = Window.orderBy("report_year", "epi_week_num", "epi_week_label")
    change = F.round(F.col("avg_completeness") - F.col("prior_week_completeness"), 1)
    return (
        weekly.withColumn("prior_week_completeness", F.lag("avg_completeness").over(w))
        .withColumn("completeness_change", change)
        .select(
            "report_year", "epi_week_label", "epi_week_num", "total_records", "avg_completeness",
            "n_highly_complete", "prior_week_completeness", "completeness_change",
            F.when(F.col("completeness_change") < -drop_points, ALERT_DROP)
            .otherwise(WITHIN_RANGE)
            .alias("quality_alert"),
        )
    )


def jurisdiction_scorecard(cases: DataFrame, contacts: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Yearly scorecard per jurisdiction: incidence, completeness grade,
    share of finished investigations closed within 21 days, secondary attack rate.

    Contacts are rolled up per case before the one-to-one join to cases, and
    the jurisdiction attributes are joined after the aggregate.
    """
    per_case = contact_rollup_per_case(contacts).select("case_id", "n_contacts_identified", "n_contacts_became_case")
    dated = cases.where(F.col("jurisdiction_id").isNotNull() & F.col("report_date").isNotNull())
    finished = F.col("investigation_status").isin(*FINISHED_INVESTIGATION) & F.col("days_to_close").isNotNull()
    agg = (
        dated.join(per_case, "case_id", "left")
        .groupBy("jurisdiction_id", F.year("report_date").cast("int").alias("report_year"))
        .agg(
            F.count("*").alias("case_count"),
            F.avg("completeness_score").alias("_mean"),
            F.count_if(finished).alias("_finished"),
            F.count_if(finished & (F.col("days_to_close") <= 21)).alias("_on_time"),
            F.sum("n_contacts_identified").alias("_contacts"),
            F.sum("n_contacts_became_case").alias("_became"),
        )
    )
    dim = jurisdictions.select("jurisdiction_id", "population_2022")
    return agg.join(dim, "jurisdiction_id", "left").select(
        "jurisdiction_id", "report_year", "case_count",
        pct("case_count", "population_2022", digits=2, scale=100_000).alias("incidence_per_100k"),
        F.round("_mean", 1).alias("completeness_mean"),
        completeness_grade(F.col("_mean")).alias("completeness_status"),
        pct("_on_time", "_finished").alias("pct_meeting_target"),
        pct("_became", "_contacts").alias("secondary_attack_rate"),
    )


def reporting_delay_profile(first_reports: DataFrame, late_days: int = 30) -> DataFrame:
    """How late reports reach the program, per jurisdiction and disease.

    Over first reports with a valid report date: delay = UTC receipt date
    minus report date, in days. ``median_delay`` and ``p90_delay`` are delays
    from the data (the first value whose cumulative share reaches 50% / 90%,
    exact via ``percentile_disc``); ``pct_late`` is the share above
    ``late_days``. The receipt date comes from epoch seconds, so it does not
    depend on the session time zone.
    """
    received = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / F.lit(86400)).cast("int"))
    delays = first_reports.withColumn("_report", parse_date("report_date")).where(F.col("_report").isNotNull())
    delays = delays.withColumn("delay_days", F.date_diff(received, F.col("_report")))
    return delays.groupBy("jurisdiction_id", "disease_name").agg(
        F.count("*").alias("reports"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay_days)").cast("int").alias("median_delay"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY delay_days)").cast("int").alias("p90_delay"),
        pct(F.count_if(F.col("delay_days") > late_days), F.count("*")).alias("pct_late"),
    )
