"""Contact tracing measures.

Contacts are first rolled up to one row per case id (partial aggregation on
the map side, so the mass-exposure case with a tenth of all contacts is
reduced before the shuffle), then joined one-to-one to cleaned cases. Counting
rows of the rolled-up table gives distinct traced cases without a
``count(distinct)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.rates import pct
from casewatch.operators.enrich import contact_rollup_per_case
from casewatch.operators.metrics import share_of


def _traced_cases(cases: DataFrame, contacts: DataFrame, case_cols) -> DataFrame:
    per_case = contact_rollup_per_case(contacts)
    return per_case.join(cases.select("case_id", *case_cols), "case_id", "inner")


def contact_tracing_metrics(contacts: DataFrame, cases: DataFrame) -> DataFrame:
    """Per jurisdiction and disease: traced cases, completion, secondary attack and loss rates."""
    traced = _traced_cases(cases, contacts, ["jurisdiction_id", "disease_name"]).where(
        F.col("jurisdiction_id").isNotNull() & F.col("disease_name").isNotNull()
    )
    agg = traced.groupBy("jurisdiction_id", "disease_name").agg(
        F.count("*").alias("total_cases_traced"),
        F.sum("n_contacts_identified").alias("total_contacts"),
        F.sum("n_contacts_completed").alias("contacts_completed"),
        F.sum("n_lost_to_followup").alias("contacts_ltf"),
        F.sum("n_contacts_became_case").alias("contacts_became_cases"),
    )
    return agg.select(
        "*",
        pct("contacts_completed", "total_contacts").alias("pct_contacts_completed"),
        pct("contacts_became_cases", "total_contacts").alias("secondary_attack_rate"),
        pct("contacts_ltf", "total_contacts").alias("loss_to_followup_rate"),
    )


def tracing_coverage(cases: DataFrame, contacts: DataFrame) -> DataFrame:
    """Share of each disease's cases with traced contacts, contacts per traced case.

    Cleaned cases are unique per case id and the rollup has one row per case,
    so plain counts after the one-to-one join are distinct case counts.
    """
    per_case = contact_rollup_per_case(contacts).select("case_id", "n_contacts_identified")
    joined = cases.select("case_id", "disease_name").join(per_case, "case_id", "left")
    agg = joined.groupBy("disease_name").agg(
        F.count("case_id").alias("total_cases"),
        F.count(F.when(F.col("n_contacts_identified").isNotNull(), F.col("case_id"))).alias("cases_with_contacts"),
        F.coalesce(F.sum("n_contacts_identified"), F.lit(0).cast("bigint")).alias("total_contacts"),
    )
    return agg.select(
        "disease_name", "total_cases", "cases_with_contacts",
        pct("cases_with_contacts", "total_cases").alias("pct_cases_traced"),
        "total_contacts",
        F.round(F.try_divide(F.col("total_contacts"), F.col("cases_with_contacts")).cast("double"), 1).alias(
            "avg_contacts_per_case"
        ),
    )


def secondary_attack_rate(cases: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per disease: contacts, became cases, attack rate, lost to follow-up and its rate."""
    traced = _traced_cases(cases, contacts, ["disease_name"])
    agg = traced.groupBy("disease_name").agg(
        F.sum("n_contacts_identified").alias("total_contacts"),
        F.sum("n_contacts_became_case").alias("became_cases"),
        F.sum("n_lost_to_followup").alias("lost_to_followup"),
    )
    return agg.select(
        "disease_name", "total_contacts", "became_cases",
        pct("became_cases", "total_contacts").alias("secondary_attack_rate"),
        "lost_to_followup",
        pct("lost_to_followup", "total_contacts").alias("loss_to_followup_rate"),
    )


def exposure_settings(contacts: DataFrame) -> DataFrame:
    """Per exposure setting: contacts, share of all, became cases, attack rate. No join."""
    agg = (
        contacts.where(F.col("exposure_setting").isNotNull())
        .groupBy("exposure_setting")
        .agg(F.count("*").alias("contact_count"), F.count_if(F.col("became_case") == "Y").alias("became_cases"))
    )
    return agg.select(
        "exposure_setting", "contact_count", share_of("contact_count").alias("pct_of_total"),
        "became_cases", pct("became_cases", "contact_count").alias("attack_rate"),
    )
