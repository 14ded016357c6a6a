"""Exact top-k search by inner product, reading sorted lists only from their start.

Each task keeps, for a shard of vectors, one list per component sorted by
value. A query reads all lists in step, each from the end that adds most to its
score. What the lists add at a place is an upper bound for every vector that no
list has shown so far, so a query may stop at the first place where that bound
falls below its k-th best score. A first short reading gives lower bounds for
the vectors met there (what was read, and the least that the other lists can
add), and the k-th best of these, or of the shards before, is the score to
beat. The stopping place follows by binary search over the list heads. All
vectors met up to it then get their final scores, for many queries in one
matrix product.

Queries are held against all vectors in blocks of bounded size, one after
another, and a task returns at most k vectors per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.sources.workspace import stored

BLOCK_NUMBERS = 1 << 22  # query components held against the vectors together
SHARD_ROWS = 1 << 13
SCORES = 1 << 21  # scores computed together


def as_integers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` for each component; null for a vector that is null or has a component that is null or not finite."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(doubles, lambda x: F.floor(x * scale)))


class Shard:
    """Vectors of one length with their sorted lists, in the order in which reading from both ends meets them."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        n = len(rows)
        lists = np.argsort(rows, axis=0, kind="stable")
        rank = np.empty_like(lists)
        np.put_along_axis(rank, lists, np.arange(n)[:, None], axis=0)
        met_at = np.minimum(rank, n - 1 - rank).min(axis=1)
        order = np.argsort(met_at, kind="stable")
        self.ids, self.rows, self.rank = ids[order], rows[order], rank[order]
        self.low = np.take_along_axis(rows, lists, axis=0)  # list heads for negative components
        self.high = self.low[::-1]
        self.met = np.searchsorted(met_at[order], np.arange(n + 1), side="left")  # vectors met before each depth

    def lower_bounds(self, up: np.ndarray, down: np.ndarray, depth: int) -> np.ndarray:
        """What the vectors met before ``depth`` score at least, for queries split into positive and negative components."""
        rows, rank = self.rows[: self.met[depth]], self.rank[: self.met[depth]]
        from_high = np.where(rank >= len(self.rows) - depth, rows, self.low[0])
        return up @ from_high.T + down @ np.where(rank < depth, rows, self.high[0]).T

    def depths(self, up: np.ndarray, down: np.ndarray, reached: np.ndarray) -> np.ndarray:
        """For each query the first depth from which no vector that was not met can reach its score."""
        first, last = np.zeros(len(up), np.int64), np.full(len(up), len(self.rows))
        while len(open_ := np.flatnonzero(first < last)):
            middle = (first[open_] + last[open_]) // 2
            reach = np.einsum("qd,qd->q", up[open_], self.high[middle]) + np.einsum("qd,qd->q", down[open_], self.low[middle])
            over = reach < reached[open_]
            last[open_[over]] = middle[over]
            first[open_[~over]] = middle[~over] + 1
        return first

    def top(self, queries: np.ndarray, own: np.ndarray, k: int, reached: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(query, id, score) of all vectors but a query's own that may be among its k best and score at least ``reached``."""
        size = max(1, SCORES // len(self.rows))
        for at in range(0, len(queries), size):
            for query, *found in self._top(queries[at : at + size], own[at : at + size], k, reached[at : at + size]):
                yield query + at, *found

    def _top(self, queries: np.ndarray, own: np.ndarray, k: int, reached: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        start = int(np.searchsorted(self.met, k, side="right"))  # the first depth that shows more than k vectors
        if start < len(self.met) and np.isneginf(reached).any():
            sure = self.lower_bounds(up, down, start)
            sure[own[:, None] == self.ids[: self.met[start]]] = -np.inf
            reached = np.maximum(reached, np.partition(sure, -k, axis=1)[:, -k])
        met = self.met[self.depths(up, down, reached)]
        order = np.argsort(met, kind="stable")
        for some in np.array_split(order[met[order] > 0], 4):  # queries that stop early share a short product
            if not len(some):
                continue
            seen = met[some[-1]]
            score = queries[some] @ self.rows[:seen].T
            score[own[some, None] == self.ids[:seen]] = -np.inf
            least = reached[some]
            if seen > k:
                least = np.maximum(least, np.partition(score, -k, axis=1)[:, -k])
            query, found = np.nonzero((score >= least[:, None]) & (score > -np.inf))
            yield some[query], self.ids[found], score[query, found]


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best rows of each query, ties to the smaller id; sorted by query and rank."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    heads = np.searchsorted(query, query, side="left")
    kept = order[np.arange(len(order)) - heads < k]
    return query[np.arange(len(order)) - heads < k], ids[kept], score[kept]


def _search(shared, k: int):
    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, vectors = shared.value
        sizes = np.array([len(v) for v in vectors])
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float64)

        def meet(rows: list[np.ndarray], names: list[int]) -> None:
            nonlocal best
            lengths = np.array([len(r) for r in rows])
            for length in np.unique(lengths):
                of, asked = np.flatnonzero(lengths == length), np.flatnonzero(sizes == length)
                if not len(asked):
                    continue
                shard = Shard(np.array(names, np.int64)[of], np.stack([rows[i] for i in of]).astype(np.float64))
                reached = np.full(len(vectors), -np.inf)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(vectors)) == k)
                reached[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
                queries = np.stack([vectors[q] for q in asked]).astype(np.float64)
                for query, ids, score in shard.top(queries, own[asked], k, reached[asked]):
                    best = _best(*(np.concatenate(c) for c in zip(best, (asked[query], ids, score))), k)

        rows, names = [], []
        for part in parts:
            rows += list(part["x"])
            names += part["vec_id"].tolist()
            while len(rows) >= SHARD_ROWS:
                meet(rows[:SHARD_ROWS], names[:SHARD_ROWS])
                del rows[:SHARD_ROWS], names[:SHARD_ROWS]
        if rows:
            meet(rows, names)
        yield pd.DataFrame({"query_id": own[best[0]], "vec_id": best[1], "score": best[2].astype(np.int64)})

    return search


def top_k(queries: DataFrame, vectors: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the k best of all other vectors, ties to the smaller id.

    Both tables have ``vec_id`` and ``x``, an array of integers. Rows in which
    either is null take no part, rows that repeat an id count once, with the
    smallest of their vectors, and a query meets only vectors of its own length.
    Scores must stay below 2**53, so that floating-point products are exact. An
    empty table gives an empty table.
    """
    spark = vectors.sparkSession
    asked, rows = (t.select("vec_id", "x").dropna().groupBy("vec_id").agg(F.min("x").alias("x")) for t in (queries, vectors))
    numbers = asked.agg(F.sum(F.size("x") + 1)).first()[0] or 0
    n_blocks = 1 + numbers // BLOCK_NUMBERS
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for block in range(n_blocks):  # the driver holds one block at a time
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block).toPandas()
        shared = spark.sparkContext.broadcast((part["vec_id"].to_numpy(np.int64), [np.array(x, np.int64) for x in part["x"]]))
        found = rows.mapInPandas(_search(shared, k), "query_id long, vec_id long, score long")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        stored(ranked.select("query_id", "rank", "vec_id", "score"), folder, f"block={block}")
        shared.unpersist()
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(folder).select("query_id", "rank", "vec_id", "score")
