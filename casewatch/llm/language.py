"""The languages of a text, also of a mixed one.

Every character trigram has a log probability per language, learned from
documents of known language. Trigrams share a fixed number of buckets, so the
model's size depends on the number of languages only. A word's score is the
sum over its trigrams, for the languages that are written in its script.
Viterbi then labels the words: staying in a language is free, switching costs
a penalty, so that spans change only where several words speak for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SWITCH = 12.0  # log probability that a change of language must gain
OUTSIDE = -50.0  # score of a word in a language that does not use its script
USES = 0.001  # share of a language's letters from which it counts as written in a script
GROUP = 1 << 20  # characters scored at a time
#: First code points of ranges that hold one script each: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic,
#: Indic and Thai scripts, Georgian, Latin and Greek extended, kana, Han, Hangul, compatibility forms.
SCRIPTS = np.array([0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1E00, 0x1F00, 0x3040, 0x3400, 0xAC00, 0xF900])


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points of all texts with 0 for anything but letters, and where each text starts."""
    points = [np.frombuffer((t or "").lower().encode("utf-32-le", "replace"), "<u4") for t in texts]
    starts = np.cumsum([1, *[len(p) + 1 for p in points]])
    whole = np.zeros(starts[-1] + 1, np.int64)
    for p, at in zip(points, starts):
        whole[at : at + len(p)] = p
    return np.where(_is_letter()[whole], whole, 0), starts


def _buckets(points: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bucket of the trigram around each position."""
    mixed = points[at - 1] * 0x9E3779B1 + points[at] * 0x85EBCA77 + points[at + 1] * 0xC2B2AE3D
    return (mixed ^ (mixed >> 17)) & (BUCKETS - 1)


@dataclass(frozen=True)
class Languages:
    """``scores`` has a row per bucket and ``uses`` a row per script, both with a column per language."""

    names: list[str]
    scores: np.ndarray
    uses: np.ndarray
    usual: int

    def spans(self, texts: list[str | None]) -> list[list[tuple[int, int]]]:
        """For each text its (language, letters) in order; none without letters."""
        points, starts = letters(texts)
        at = np.flatnonzero(points)
        if not len(at):
            return [[] for _ in texts]
        heads = np.flatnonzero(np.diff(at, prepend=-1) != 1)
        words = np.add.reduceat(self.scores[_buckets(points, at)], heads, axis=0)
        uses = self.uses[np.searchsorted(SCRIPTS, points[at[heads]], side="right") - 1]
        words = np.where(uses, words, OUTSIDE * uses.any(axis=1, keepdims=True))
        words[~uses.any(axis=1)] = 0.0  # nobody's script: the words around decide
        text = np.searchsorted(starts, at[heads], side="right") - 1
        penalty = np.where(np.diff(text, prepend=-1) != 0, 0.0, SWITCH)
        first = np.flatnonzero(penalty == 0)
        words[first, self.usual] += 1e-6  # a tie goes to the most common language
        label = viterbi(words, penalty)
        size = np.diff(np.append(heads, len(at)))
        new = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (penalty == 0))
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        for t, name, n in zip(text[new].tolist(), label[new].tolist(), np.add.reduceat(size, new).tolist()):
            found[t].append((name, n))
        return found


def viterbi(scores: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """The best label per row, where a change of label before row i costs ``penalty[i]``.

    The rows are cut into blocks that advance together, once from every
    possible label before the block, and once more when those are known.
    """
    n, k = scores.shape
    steps = max(1, int(n**0.5))
    blocks = -(-n // steps)
    padded = np.zeros((blocks * steps, k))
    padded[:n] = scores
    cost = np.zeros(blocks * steps)
    cost[:n] = penalty
    padded, cost = padded.reshape(blocks, steps, k), cost.reshape(blocks, steps)

    ahead = np.tile(np.where(np.eye(k, dtype=bool), 0.0, -np.inf), (blocks, 1, 1))
    for i in range(steps):
        ahead = np.maximum(ahead, ahead.max(axis=2, keepdims=True) - cost[:, i, None, None]) + padded[:, i, None, :]
    before = np.zeros((blocks, k))
    for b in range(1, blocks):
        before[b] = (before[b - 1][:, None] + ahead[b - 1]).max(axis=0)
        before[b] -= before[b].max()
    value = np.empty((blocks, steps, k))
    stay = np.empty((blocks, steps, k), bool)
    now = before
    best = np.empty((blocks, steps), np.int64)  # label to come from when switching
    for i in range(steps):
        switched = now.max(axis=1, keepdims=True) - cost[:, i, None]
        stay[:, i], best[:, i] = now >= switched, now.argmax(axis=1)
        now = value[:, i] = np.maximum(now, switched) + padded[:, i]

    stay, best = stay.reshape(-1, k)[:n], best.reshape(-1)[:n]
    left = np.maximum.accumulate(np.where(stay, 0, np.arange(n)[:, None]), axis=0)  # last switch into each label
    label, end, name = np.empty(n, np.int64), n, int(value.reshape(-1, k)[n - 1].argmax())
    while end > 0:
        start = int(left[end - 1, name])
        label[start:end] = name
        name, end = int(best[start]), start
    return label


def fit(docs: DataFrame) -> Languages:
    """Learn from all rows with ``text`` and a ``lang`` that is not null.

    The driver receives at most one number per language and bucket or script.
    Without any such row there are no languages, and every text is undetermined.
    """

    def counts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for part in parts:
            for lang, text in zip(part["lang"], part["text"]):
                points, _ = letters([text])
                at = np.flatnonzero(points)
                seen = total.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                seen[:BUCKETS] += np.bincount(_buckets(points, at), minlength=BUCKETS)
                seen[BUCKETS:] += np.bincount(np.searchsorted(SCRIPTS, points[at], side="right") - 1, minlength=len(SCRIPTS))
        for lang, seen in total.items():
            cells = np.flatnonzero(seen)
            yield pd.DataFrame({"lang": lang, "cell": cells, "n": seen[cells]})

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    cells = known.mapInPandas(counts, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(cells["lang"].unique())
    seen = np.zeros((BUCKETS + len(SCRIPTS), len(names)))
    seen[cells["cell"].to_numpy(np.int64), np.searchsorted(names, cells["lang"]) if names else []] = cells["n"]
    trigrams, scripts = seen[:BUCKETS] + 0.5, seen[BUCKETS:]
    uses = scripts >= np.maximum(USES * scripts.sum(axis=0), 1)
    return Languages(names, np.log(trigrams / trigrams.sum(axis=0)), uses, int(scripts.sum(axis=0).argmax()) if names else 0)


def languages(text: Column, model: Languages, spark) -> Column:
    """Main language of a text (``lang``), the share of its letters in that language (``score``), and its ``spans``.

    A text that is null or has no letter is ``und`` with score 0 and no spans.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, spans array<struct<lang:string,n_letters:long>>")
    def labelled(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: Languages = shared.value
        for part in parts:
            rows, group, size = [], [], 0
            for text in part:
                group.append(text)
                size += len(text or "")
                if size >= GROUP:
                    rows += _rows(known, group)
                    group, size = [], 0
            yield pd.DataFrame(rows + _rows(known, group), columns=["lang", "score", "spans"])

    return labelled(text)


def _rows(known: Languages, texts: list[str | None]) -> list[tuple]:
    if not known.names:
        return [("und", 0.0, [])] * len(texts)
    rows = []
    for spans in known.spans(texts):
        share = np.zeros(len(known.names))
        for name, n in spans:
            share[name] += n
        main = int(share.argmax())
        named = [{"lang": known.names[name], "n_letters": n} for name, n in spans]
        rows.append((known.names[main], float(share[main] / share.sum()), named) if spans else ("und", 0.0, []))
    return rows
