"""Transmission chains: infection followed from case to case through traced contacts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.graph import connected_components
from casewatch.operators.cleaning import first_per_key
from casewatch.sources.workspace import stored


def infection_links(cases: DataFrame, contacts: DataFrame, contact_links: DataFrame) -> DataFrame:
    """``(a, b)``: case ``b`` was infected as a contact of case ``a``; each pair once.

    The first message about a contact counts. Both cases must be known and differ.
    """
    became = first_per_key(contact_links.where("contact_id is not null"), "contact_id").select("contact_id", F.col("resulting_case_id").alias("b"))
    pairs = contacts.select("contact_id", F.col("case_id").alias("a")).join(became, "contact_id").where("a <> b").select("a", "b").distinct()
    for end in ("a", "b"):
        pairs = pairs.join(cases.select(F.col("case_id").alias(end)), end, "left_semi")
    return pairs


def generations(links: DataFrame, folder: str) -> DataFrame:
    """``(case_id, generation)``: the fewest links from a case that no link leads to.

    Cases that none of those reaches have no row. Each generation is found from
    the one before, among the links to cases not reached yet, so every round
    reads less than the last; their number is that of the longest way of infection.
    """
    last = links.select(F.col("a").alias("case_id")).distinct().join(links.select(F.col("b").alias("case_id")), "case_id", "left_anti")
    last = stored(last, folder, "generation-0")
    found = [last.withColumn("generation", F.lit(0))]
    while last.take(1):
        reached = F.max(F.col("hit").isNotNull()).over(Window.partitionBy("b")).alias("reached")
        tried = links.join(last.select(F.col("case_id").alias("a"), F.lit(1).alias("hit")), "a", "left").select("a", "b", reached)
        tried = stored(tried, folder, f"generation-{len(found)}")
        last = tried.where("reached").select(F.col("b").alias("case_id")).distinct()
        links = tried.where("not reached").select("a", "b")
        found.append(last.withColumn("generation", F.lit(len(found))))
    return reduce(DataFrame.unionByName, found)


def transmission_chains(cases: DataFrame, contacts: DataFrame, contact_links: DataFrame, folder: str) -> DataFrame:
    """Each linked case with its chain, the chain's size, its generation and the cases it led to.

    A chain holds all cases connected by links in either direction and is named
    by its smallest case id. ``folder`` takes the intermediate tables.
    """
    links = stored(infection_links(cases, contacts, contact_links), folder, "links")
    members = stored(connected_components(links, folder).toDF("case_id", "chain_id"), folder, "chains")
    sizes = members.groupBy("chain_id").agg(F.count("*").alias("chain_size"))
    led_to = links.groupBy(F.col("a").alias("case_id")).agg(F.count("*").alias("secondary_cases"))
    return (
        members.join(sizes, "chain_id")
        .join(generations(links, folder), "case_id", "left")
        .join(led_to, "case_id", "left")
        .select("case_id", "chain_id", "chain_size", "generation", F.coalesce("secondary_cases", F.lit(0).cast("bigint")).alias("secondary_cases"))
    )
