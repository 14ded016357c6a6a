"""Where and when a disease clusters: a space-time scan over jurisdictions, regions and runs of weeks.

Every zone and window of a few weeks is scored by how unlikely its count is if
the disease's cases fall on zones and weeks independently (the likelihood ratio
of a Poisson scan statistic). The p value comes from replicas in which the
report weeks are dealt out anew among the cases: how often does the highest
score anywhere reach the one seen?

Cases are counted by disease, jurisdiction and week first. What one task holds
is a disease's table of those counts, whose size depends on the years covered
and not on the number of cases. The replicas are spread over tasks in blocks.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST_WINDOW = 8
REPLICAS = 999
BLOCK = 37  # replicas that one task deals out and scores
TASKS = 200  # over which all blocks are spread; their rows are too few for Spark to do so by size
TIE = 1e-9
LARGEST_EXACT_DEAL = 10**9 - 1  # numpy draws exactly up to here

SCORES = "disease_name string, zone_type string, zone string, week bigint, weeks int, case_count bigint, expected_count double, score double"


def window_scores(counts: np.ndarray, weeks: np.ndarray, longest: int):
    """Yield ``(starts, lengths, c, e, score)`` of all windows that begin and end in a week with cases.

    ``counts`` has cases by zone and week on its last two axes, ``weeks`` the
    numbers of the weeks that have any. Other windows equal a shorter one. The
    zones may overlap, so the last zone must be the whole disease. Windows
    without more cases than expected score 0.
    """
    summed = np.concatenate([np.zeros((*counts.shape[:-1], 1)), counts.cumsum(axis=-1)], axis=-1)
    in_zone, total = summed[..., -1:], summed[..., -1:, -1:]
    for step in range(min(longest, len(weeks))):
        starts = np.flatnonzero(weeks[step:] - weeks[: len(weeks) - step] < longest)
        if not len(starts):
            continue
        c = summed[..., starts + step + 1] - summed[..., starts]
        e = in_zone * c[..., -1:, :] / total
        above = c > e
        inside, expected, outside = c[above], e[above], (total - c)[above]
        rest = np.log(np.maximum(outside, 1) / (total - e)[above])
        score = np.zeros(c.shape)
        score[above] = inside * np.log(inside / expected) + outside * rest
        yield starts, weeks[starts + step] - weeks[starts] + 1, c, e, score


def deal_weeks(rng: np.random.Generator, by_week: np.ndarray, by_place: np.ndarray) -> np.ndarray:
    """Counts by place and week after dealing the weeks out anew among the cases.

    Totals by place and by week stay. Above a billion cases the draws are
    rounded normal ones, whose relative error is far below any count's spread.
    """
    left, dealt = by_week.copy(), np.zeros((len(by_place), len(by_week)), np.int64)
    for place, n in enumerate(by_place[:-1]):
        if left.sum() <= LARGEST_EXACT_DEAL:
            dealt[place] = rng.multivariate_hypergeometric(left, n, method="marginals")
        else:
            dealt[place] = _deal_many(rng, left, int(n))
        left -= dealt[place]
    dealt[-1] = left
    return dealt


def _deal_many(rng: np.random.Generator, left: np.ndarray, n: int) -> np.ndarray:
    drawn, others = np.zeros(len(left), np.int64), int(left.sum())
    for week, size in enumerate(left.tolist()):
        share = size / others if others else 0.0
        spread = (n * share * (1 - share) * (others - n) / max(others - 1, 1)) ** 0.5
        others -= size
        drawn[week] = min(max(round(rng.normal(n * share, spread)), n - others, 0), n, size)
        n -= int(drawn[week])
    return drawn


def _table(rows: pd.DataFrame):
    """One disease's counts by jurisdiction and week, its weeks, and which jurisdictions each zone has."""
    table = rows.pivot_table(index=["region", "jurisdiction_id"], columns="week", values="n", aggfunc="sum", fill_value=0).sort_index()
    regions, places = (table.index.get_level_values(level) for level in (0, 1))
    names = regions.unique()
    zones = [("jurisdiction", place) for place in places] + [("region", region) for region in names]
    members = np.vstack([np.eye(len(places)), regions.to_numpy() == names.to_numpy()[:, None], np.ones(len(places))])
    return table.to_numpy(np.int64), table.columns.to_numpy(np.int64), zones, members


def _best_windows(longest: int):
    def best(rows: pd.DataFrame) -> pd.DataFrame:
        counts, weeks, zones, members = _table(rows)
        parts = [
            pd.DataFrame({"zone": zone, "start": weeks[starts], "weeks": lengths, "c": c[zone], "e": e[zone], "score": score[zone]})
            for starts, lengths, c, e, score in window_scores(members @ counts, weeks, longest)
            for zone in range(len(zones))
        ]
        found = pd.concat(parts)
        found = found[found["c"] > found["e"]]
        found = found[found["score"] >= found.groupby("zone")["score"].transform("max") - TIE]
        found = found.sort_values(["zone", "weeks", "start"]).drop_duplicates("zone")
        kinds, names = (np.array([zones[zone][i] for zone in found["zone"]], object) for i in (0, 1))
        return pd.DataFrame({
            "disease_name": pd.Series([rows["disease_name"].iloc[0]] * len(found), dtype=object),
            "zone_type": pd.Series(kinds, dtype=object), "zone": pd.Series(names, dtype=object),
            "week": found["start"].to_numpy(np.int64), "weeks": found["weeks"].to_numpy(np.int32), "case_count": found["c"].to_numpy(np.int64),
            "expected_count": found["e"].to_numpy(), "score": found["score"].to_numpy(),
        })

    return best


def _replica_maxima(longest: int, replicas: int, seed: int):
    def highest(rows: pd.DataFrame) -> pd.DataFrame:
        disease, block = rows["disease_name"].iloc[0], int(rows["block"].iloc[0])
        counts, weeks, _, members = _table(rows)
        rng = np.random.default_rng([seed, zlib.crc32(disease.encode()), block])
        found = []
        for _ in range(block * BLOCK, min((block + 1) * BLOCK, replicas)):
            dealt = members @ deal_weeks(rng, counts.sum(axis=0), counts.sum(axis=1))
            found.append(max(score.max() for *_, score in window_scores(dealt, weeks, longest)))
        return pd.DataFrame({"disease_name": disease, "highest": found})

    return highest


def space_time_counts(cases: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """``(disease_name, region, jurisdiction_id, week, n)`` over cleaned cases of known jurisdictions; weeks count from Monday 1970-01-05."""
    week = F.floor((F.unix_date("report_date") - 4) / 7).alias("week")
    counts = cases.where("disease_name is not null and report_date is not null").groupBy("disease_name", "jurisdiction_id", week).agg(F.count("*").alias("n"))
    return counts.join(jurisdictions.select("jurisdiction_id", "region"), "jurisdiction_id")


def space_time_clusters(counts: DataFrame, longest: int = LONGEST_WINDOW, replicas: int = REPLICAS, seed: int = 42) -> DataFrame:
    """The window with the highest score of each disease and zone that has any above expectation, with its p value.

    ``counts`` is a stored table of :func:`space_time_counts`. Of equal scores
    the shortest window counts, then the earliest. With 999 replicas the
    standard error of a p value is at most 0.016.
    """
    best = counts.groupBy("disease_name").applyInPandas(_best_windows(longest), SCORES)
    blocks = counts.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit((replicas - 1) // BLOCK)))).repartition(TASKS, "disease_name", "block")
    highest = blocks.groupBy("disease_name", "block").applyInPandas(_replica_maxima(longest, replicas, seed), "disease_name string, highest double")
    by_disease = highest.groupBy("disease_name").agg(F.collect_list("highest").alias("highest"))
    reached = F.size(F.filter("highest", lambda h: h >= F.col("score") - TIE))
    return best.join(by_disease, "disease_name").select(
        "disease_name", "zone_type", "zone", F.date_from_unix_date((F.col("week") * 7 + 4).cast("int")).alias("first_week"), "weeks",
        "case_count", "expected_count", "score", ((reached + 1) / F.lit(replicas + 1)).alias("p_value"),
    )
