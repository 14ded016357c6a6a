"""Probable matches: reports that describe the same case although typing errors make them differ.

1. Candidates are all pairs of reports that agree in everything but at most
   two typed columns. A report gets one key for each two typed columns it can
   do without: the combined hash of all its other columns. Candidates share a
   key, so no report is compared with all others of its day or jurisdiction.
2. Each typed column of a pair is equal, one character apart, different, or
   missing on both sides. Pairs with the same pattern of these outcomes are
   counted together.
3. The pairs are a mixture of two kinds, reports of one case and reports of two
   cases that happen to be alike. How often each kind shows each outcome is
   learned from the counts alone by expectation maximisation (the model of
   Fellegi and Sunter); no labelled pairs are needed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.operators.linkage import IDENTITY_COLS
from casewatch.sources.workspace import stored

TYPED_COLS = ("disease_name", "report_date", "onset_date", "close_date", "jurisdiction_id", "age_years", "sex", "race_ethnicity")
OUTCOMES = "=~!?"  # equal, one character apart, different, missing on both sides
# How often reports of one case, and of two alike cases, are expected to show each outcome before any pair is seen.
SAME_CASE = (0.80, 0.15, 0.01, 0.04)
OTHER_CASE = (0.60, 0.05, 0.25, 0.10)


def candidate_pairs(reports: DataFrame, typed=TYPED_COLS, identity=IDENTITY_COLS) -> DataFrame:
    """``(case_id_a, case_id_b)``: pairs that differ in at most two typed columns, each once, smaller id first."""
    content = [c for c in reports.columns if c not in identity]
    hashes = reports.select("case_id", *(F.xxhash64(F.lit(c), F.col(c).cast("string")).alias(c) for c in content))

    def without(left_out: tuple[str, str]) -> Column:
        kept = [c for c in content if c not in left_out]
        key = F.col(kept[0])
        for c in kept[1:]:
            key = key.bitwiseXOR(F.col(c))
        return key

    keys = hashes.select("case_id", F.explode(F.array(*map(without, combinations(typed, 2)))).alias("key"))
    pairs = keys.toDF("case_id_a", "key").join(keys.toDF("case_id_b", "key"), "key").where("case_id_a < case_id_b")
    return pairs.select("case_id_a", "case_id_b").distinct()


def outcome(a: Column, b: Column) -> Column:
    """How two values of a typed column compare, as one of ``OUTCOMES``."""
    a, b = a.cast("string"), b.cast("string")
    one_replaced = (F.length(a) == F.length(b)) & (F.levenshtein(a, b, 1) == 1)
    return F.when(a.isNull() & b.isNull(), "?").when(a == b, "=").when(one_replaced, "~").otherwise("!")


def match_probabilities(patterns: list[str], counts: list[int], rounds: int = 200) -> np.ndarray:
    """For each pattern of outcomes, the learned probability that its pairs describe one case.

    What is expected beforehand weighs as much as all pairs together. Without
    it, the second kind would take up some of the reports of one case wherever
    hardly any pairs are of two cases.
    """
    n = np.array(counts, float)
    shown = np.array([[[o == c for o in OUTCOMES] for c in pattern] for pattern in patterns], float)
    expected = np.array([[SAME_CASE] * shown.shape[1], [OTHER_CASE] * shown.shape[1]])
    kinds = expected
    share = np.array([0.5, 0.5])
    for _ in range(rounds):
        logs = np.log(share) + np.einsum("pco,kco->pk", shown, np.log(kinds))
        belongs = np.exp(logs - np.logaddexp.reduce(logs, axis=1, keepdims=True))
        weight = belongs * n[:, None]
        share = (weight.sum(axis=0) + 1) / (n.sum() + 2)
        seen = np.einsum("pk,pco->kco", weight, shown) + n.sum() * expected
        kinds = seen / seen.sum(axis=2, keepdims=True)
    return belongs[:, 0]


def probable_matches(reports: DataFrame, folder: str, least: float = 0.5, typed=TYPED_COLS) -> DataFrame:
    """Pairs of reports that describe the same case with a probability of at least ``least``.

    ``reports`` has one row for each ``case_id``, none null. ``folder`` takes
    the intermediate tables. The driver sees only the counts of patterns, whose
    number depends on the typed columns and not on the reports.
    """
    pairs = stored(candidate_pairs(reports, typed), folder, "candidates")
    for side in "ab":
        values = reports.select(F.col("case_id").alias(f"case_id_{side}"), F.struct(*typed).alias(side))
        pairs = pairs.join(values, f"case_id_{side}")
    pattern = F.concat(*(outcome(F.col("a")[c], F.col("b")[c]) for c in typed)).alias("pattern")
    compared = stored(pairs.select("case_id_a", "case_id_b", pattern), folder, "compared")
    counted = compared.groupBy("pattern").count().orderBy("pattern").collect()
    if not counted:
        return compared.select("case_id_a", "case_id_b", F.lit(0.0).alias("match_probability"))
    found = match_probabilities([r[0] for r in counted], [r[1] for r in counted])
    judged = [(r[0], float(p)) for r, p in zip(counted, found) if p >= least]
    return compared.join(reports.sparkSession.createDataFrame(judged, "pattern string, match_probability double"), "pattern").drop("pattern")
