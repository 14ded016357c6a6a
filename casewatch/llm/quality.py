"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics. Per class the
training rows give a mean and a covariance, shrunk towards a multiple of the
identity so that it can always be inverted. A document's score is the
probability of the good class from the difference of the two Gaussian log
densities; their Mahalanobis distances use Cholesky factors computed once.

The statistics of the training rows are summed by Spark over all labelled
documents; the driver sees one row per class and matrix cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LETTER, DIGIT, STOP, SYMBOL = range(5)
#: Kinds of bytes; white space and bytes that fit no other kind count only in the length.
KIND = np.zeros((256, 5))
KIND[65:91, UPPER] = 1
KIND[65:91, LETTER] = KIND[97:123, LETTER] = KIND[128:, LETTER] = 1
KIND[48:58, DIGIT] = 1
KIND[[ord(c) for c in ".,;:?'\"()-"], STOP] = 1
KIND[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"], SYMBOL] = 1
#: Shares start from these usual values, which count as this many observations, so that a few words of text don't look extreme.
USUAL = {"repeated": 0.0, "capitals": 0.03, "digits": 0.0, "stops": 0.03, "symbols": 0.0, "breaks": 0.01}
WEIGHT = 30


def statistics(text: bytes | None) -> np.ndarray:
    """Transformed statistics of a text: length, variety and repetition of its
    words, word length, shares of capitals, digits, stops and symbols. A null text counts as empty."""
    text = text or b""
    words = text.split()
    n = len(words)
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ KIND
    repeated = sum(map(eq, words, islice(words, 1, None)))
    letters, inked = kinds[LETTER], len(text) - n

    def share(part: float, whole: float, usual: str) -> float:
        smoothed = (part + WEIGHT * USUAL[usual]) / (whole + WEIGHT)
        return np.arcsin(np.sqrt(min(1.0, smoothed)))  # evens out the variance of shares

    return np.array(
        [
            np.log1p(n),
            np.log1p(len(set(words))) / np.log1p(n) if n else 1.0,
            np.log((letters + 5 * WEIGHT) / (n + WEIGHT)),
            share(repeated, n, "repeated"),
            share(kinds[UPPER], letters, "capitals"),
            share(kinds[DIGIT], inked, "digits"),
            share(kinds[STOP], inked, "stops"),
            share(kinds[SYMBOL], inked, "symbols"),
            share(text.count(b"\n"), n, "breaks"),
        ]
    )


def text_statistics(text: Column) -> Column:
    """:func:`statistics` of a text column, as an array of doubles."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return measured(text.cast("binary"))


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussians with their priors; ``classes`` holds (log prior, mean, inverse Cholesky factor, log determinant) of 0 and 1."""

    share_good: float
    classes: tuple | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        if self.classes is None:
            return np.full(len(x), self.share_good)
        density = []
        for prior, mean, inverse, log_det in self.classes:
            distance = np.square((x - mean) @ inverse.T).sum(axis=1)
            density.append(prior - 0.5 * (distance + log_det))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(rows: DataFrame, shrinkage: float = 0.02) -> Discriminant:
    """Fit on all rows with ``x`` (array of doubles) and ``label`` (0 or 1).

    Rows with another or no label are ignored. If a class has no rows, every
    score is the share of class 1, or 1 without any rows: nothing then speaks
    against a document.
    """
    cells = rows.where("label in (0, 1)").select(
        "label",
        F.posexplode(
            F.concat(F.array(F.lit(1.0)), "x", F.flatten(F.transform("x", lambda a: F.transform("x", lambda b: a * b))))
        ).alias("cell", "value"),
    )
    sums = {0: {}, 1: {}}
    for r in cells.groupBy("label", "cell").agg(F.sum("value").alias("total")).collect():
        sums[int(r["label"])][r["cell"]] = r["total"]
    n = {c: sums[c].get(0, 0.0) for c in sums}
    if not (n[0] and n[1]):
        return Discriminant(1.0 if not n[0] else 0.0)

    d = int((len(sums[0]) - 1 + 0.25) ** 0.5)
    total = {c: np.array([sums[c][i] for i in range(len(sums[c]))]) for c in sums}
    mean = {c: total[c][1 : d + 1] / n[c] for c in sums}
    spread = {c: total[c][d + 1 :].reshape(d, d) / n[c] - np.outer(mean[c], mean[c]) for c in sums}
    scale = np.sqrt(np.maximum(np.diag(spread[0] + spread[1]) / 2, 1e-6))
    classes = []
    for c in (0, 1):
        standard = spread[c] / np.outer(scale, scale)
        shrunk = (1 - shrinkage) * standard + shrinkage * np.eye(d) * max(np.trace(standard) / d, 1e-3)
        factor = np.linalg.cholesky(shrunk)
        log_det = 2 * np.log(np.diag(factor)).sum()
        classes.append((np.log(n[c] / (n[0] + n[1])), mean[c], np.linalg.inv(factor) / scale, log_det))
    return Discriminant(n[1] / (n[0] + n[1]), tuple(classes))


def scores(x: Column, model: Discriminant) -> Column:
    """Score a column of statistics with a fitted model."""

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(model.score(np.stack(part.to_numpy())) if len(part) else [], dtype="float64")

    return scored(x)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_on_labels(measured: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the labelled documents that are not held out.

    ``measured`` has ``doc_id`` and the statistics ``x``; ``labels`` has
    ``doc_id`` and ``quality``. Documents whose id is null are never learned from.
    """
    known = labels.select("doc_id", F.col("quality").alias("label"))
    return fit(measured.where(~held_out(F.col("doc_id"))).join(known, "doc_id").select("x", "label"))
