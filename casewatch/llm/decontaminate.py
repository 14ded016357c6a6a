"""Benchmark passages in training documents, found with suffix arrays.

The benchmark is split into blocks of bounded size, and each block is broadcast
and held against all documents. A task puts the documents of a record batch
into one shard of word numbers, keeps the stretches that could belong to a
benchmark passage, sorts their suffixes and binary-searches every suffix of
every benchmark text in them. That gives its longest verbatim match in the
shard and every place of its window: ``window`` words, or the whole text if it
has fewer. Words in any such place are hit.

No document leaves its task, so a passage that a third of all documents share
costs each of them the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.columns import unused
from casewatch.llm.suffix_array import suffix_array

WINDOW = 10
BLOCK_BYTES = 8 << 20  # benchmark text in one broadcast
SHARD_WORDS = 1 << 20
#: Lower-cases A-Z and blanks every byte that belongs to no word (00-2F, 3A-60 and 7B-7F otherwise).
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters a-z and characters beyond ASCII."""
    return (text or b"").translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Windows:
    """The suffixes of a block of benchmark texts, as rows of word numbers from 1.

    ``rows`` has each suffix's first ``WINDOW`` words (0 behind its end),
    ``length`` the words of its window, ``item`` the text's place in ``ids``.
    """

    numbers: dict[bytes, int]
    rows: np.ndarray
    length: np.ndarray
    item: np.ndarray
    ids: list

    @classmethod
    def of(cls, items: list[tuple[object, bytes | None]]) -> Windows:
        numbers: dict[bytes, int] = {}
        rows, length, item = [], [], []
        for i, (_, text) in enumerate(items):
            ws = [numbers.setdefault(w, len(numbers) + 1) for w in words(text)]
            n = min(WINDOW, len(ws))
            for at in range(len(ws) - n + 1 if ws else 0):
                rows.append(ws[at : at + n] + [0] * (WINDOW - n))
                length.append(n)
                item.append(i)
        return cls(
            numbers, np.array(rows, np.int64).reshape(-1, WINDOW), np.array(length, np.int64), np.array(item, np.int64), [k for k, _ in items]
        )

    def candidates(self, shard: np.ndarray) -> np.ndarray:
        """The shard with every word set to 0 that is in no stretch starting like a window."""
        size = len(self.numbers) + 1
        two = np.append(shard, 0)
        pairs = two[:-1] * size + two[1:]
        longer = self.length > 1
        starts = np.isin(pairs, np.unique(self.rows[longer, 0] * size + self.rows[longer, 1])) & (shard > 0)
        starts |= np.isin(shard, np.unique(self.rows[~longer, 0])) & (shard > 0)
        cover = np.zeros(len(shard) + WINDOW, np.int64)
        at = np.flatnonzero(starts)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + WINDOW, -1)
        return np.where(np.cumsum(cover)[: len(shard)] > 0, shard, 0)

    def places(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (window, position in the shard) at which a window stands."""
        kept = self.candidates(shard)
        edges = (kept > 0) | np.concatenate([[False], kept[:-1] > 0])  # one separator behind each stretch
        position = np.flatnonzero(edges)
        text = kept[position]
        order, _ = suffix_array(text, WINDOW)
        order = order[np.searchsorted(text[order], 1) :]  # suffixes that start with a word
        padded = np.concatenate([text, np.zeros(WINDOW, np.int64)])
        low, high = self._bound(padded, order, False), self._bound(padded, order, True)
        count = high - low
        window = np.repeat(np.arange(len(count)), count)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return window, position[order[np.repeat(low, count) + within]]

    def _bound(self, padded: np.ndarray, order: np.ndarray, after: bool) -> np.ndarray:
        """Binary search for all windows at once: the first sorted suffix not before (or after) each."""
        low, high = np.zeros(len(self.rows), np.int64), np.full(len(self.rows), len(order), np.int64)
        columns = np.arange(WINDOW)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            suffix, own = padded[order[middle][:, None] + columns], self.rows[open_]
            apart = (suffix != own) & (columns < self.length[open_, None])
            first = apart.argmax(axis=1)
            rows = np.arange(len(open_))
            differs, less = apart[rows, first], suffix[rows, first] < own[rows, first]
            right = np.where(differs, less, after)
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low


def _hits(text: Column, windows, id_type: str) -> Column:
    """Per text: its number of words, spans of hit words as (first, behind last), and its longest match with each benchmark text found."""

    @F.pandas_udf(f"n_words long, spans array<struct<a:int,b:int>>, matches array<struct<item_id:{id_type},start:int,n_words:int>>")
    def found(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: Windows = windows.value
        number = known.numbers.get
        for part in parts:
            rows, shard, size = [], [], 0
            for text in part:
                ws = words(text)
                shard.append(np.fromiter((number(w, 0) for w in ws), np.int64, len(ws)))
                size += len(ws) + 1
                if size >= SHARD_WORDS:
                    rows += shard_hits(known, shard)
                    shard, size = [], 0
            yield pd.DataFrame(rows + shard_hits(known, shard), columns=["n_words", "spans", "matches"])

    return found(text.cast("binary"))


def shard_hits(known: Windows, texts: list[np.ndarray]) -> list[tuple[int, list, list]]:
    """Number of words, hit spans and longest matches of each text of a shard."""
    if not texts:
        return []
    gap = np.zeros(1, np.int64)
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    shard = np.concatenate([x for t in texts for x in (t, gap)])
    window, at = known.places(shard)
    doc = np.searchsorted(starts, at, side="right") - 1

    cover = np.zeros(len(shard) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + known.length[window], -1)
    hit = np.concatenate([[False], np.cumsum(cover)[:-1] > 0])
    edges = np.flatnonzero(hit[1:] != hit[:-1])  # the gap behind each text ends its last span
    spans: dict[int, list] = {}
    for d, a, b in zip((np.searchsorted(starts, edges[::2], side="right") - 1).tolist(), edges[::2].tolist(), edges[1::2].tolist()):
        spans.setdefault(d, []).append({"a": a - int(starts[d]), "b": b - int(starts[d])})

    # windows that follow one another in both texts are one verbatim match
    item, shift = known.item[window], at - window
    order = np.lexsort((at, shift, item, doc))
    keys = np.stack([doc[order], item[order], shift[order], at[order] - np.arange(len(at))])
    heads = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])) if len(at) else np.zeros(0, np.int64)
    length = np.diff(np.append(heads, len(at))) - 1 + known.length[window[order[heads]]]
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for d, i, p, n in zip(keys[0, heads].tolist(), keys[1, heads].tolist(), at[order[heads]].tolist(), length.tolist()):
        best[d, i] = max(best.get((d, i), (0, 0)), (n, int(starts[d]) - p))
    matches: dict[int, list] = {}
    for (d, i), (n, p) in best.items():
        if known.ids[i] is not None:
            matches.setdefault(d, []).append({"item_id": known.ids[i], "start": -p, "n_words": n})
    return [(len(t), spans.get(d, []), matches.get(d, [])) for d, t in enumerate(texts)]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``matches``.

    ``n_hit`` counts the words inside any window of a benchmark text.
    ``matches`` has, for each benchmark text with a window in the document, its
    longest verbatim match: ``item_id``, first word and number of words.

    A null or empty text has no words, hits nothing and is never found. Texts
    that repeat in the benchmark are found each under its own id; the words of
    a text with a null id are hit, but ``matches`` leaves it out. Columns of
    ``docs`` with the added names are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    kept = docs.drop("n_words", "n_hit", "matches")
    blocks = {}
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        windows = Windows.of([(r["item_id"], r["text"] and bytes(r["text"])) for r in rows])
        blocks[unused(kept, f"block_{block}")] = _hits(F.col("text"), spark.sparkContext.broadcast(windows), id_type)
    covered = F.aggregate(
        F.array_sort(F.concat(*[F.col(b)["spans"] for b in blocks])),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["b"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(acc["end"], s["a"]))).cast("long").alias("n"),
        ),
        lambda acc: acc["n"],
    )
    return kept.withColumns(blocks).select(
        *kept.columns,
        F.col(next(iter(blocks)))["n_words"].alias("n_words"),
        covered.alias("n_hit"),
        F.concat(*[F.col(b)["matches"] for b in blocks]).alias("matches"),
    )


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no window of a benchmark text stands."""
    return find_benchmark_text(docs, benchmark).where("n_hit = 0").select(docs.columns)
