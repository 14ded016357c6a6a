"""Ranked lexical search: the best documents for each query by the words they share.

A document is a sparse vector of impacts, one for each term it holds; a query
is a vector of term weights, and a score is their inner product. Each task
orders the vectors it meets by length and cuts them into buckets of similar
length. A query skips a bucket if, by the Cauchy-Schwarz inequality, even the
longest vector in it cannot reach the query's k-th best score so far. Inside a
bucket the query's heaviest terms are summed first; a document goes on only if
the largest impacts that the bucket has for the other terms could still lift it
to that score. The scores of the survivors are computed whole, in integers.

Queries are held against all documents in blocks of bounded size. A document is
read for its statistics and for its score, and never leaves its task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.decontaminate import words
from casewatch.sources.workspace import stored

BLOCK_TERMS = 1 << 14  # terms of the queries held against the documents together
SHARD_TERMS = 1 << 21  # query terms in the documents that are ordered by length together
BUCKET_DOCS = 1 << 10
HEAVY = 8  # terms of a query that are summed before a document is dropped
FLAT, SLOPE = 25, 75  # parts of a document's length norm: fixed, and in proportion to its length


def _numbered(texts: Iterator[bytes | None], numbers: dict[bytes, int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text its number of terms, and which of the numbered terms it holds how often."""
    for text in texts:
        terms = words(text)
        counts = np.bincount(np.fromiter((numbers[t] for t in terms if t in numbers), np.int64))
        held = np.flatnonzero(counts)
        yield len(terms), held, counts[held]


def _statistics(numbers):
    """Rows of (term, documents that hold it); term -1 has the documents with any term, -2 all terms with repeats."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(len(numbers.value), np.int64), 0, 0
        for batch in batches:
            for size, held, _ in _numbered((t.as_py() for t in batch.column(0)), numbers.value):
                documents += size > 0
                total += size
                holding[held] += 1
        used = np.flatnonzero(holding)
        terms, counts = np.append(used, [-1, -2]), np.append(holding[used], [documents, total])
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(counts)], ["term", "n"])

    return count


class Bucket:
    """Documents of similar vector length with a dense row of impacts for each term, as far as any of them holds it."""

    def __init__(self, ids: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        self.ids = ids
        terms = np.concatenate([t for t, _ in vectors])
        used, row = np.unique(terms, return_inverse=True)
        self.impacts = np.zeros((len(used) + 1, len(ids)), np.int64)  # the last row is for terms that nobody here holds
        self.impacts[row, np.repeat(np.arange(len(ids)), [len(t) for t, _ in vectors])] = np.concatenate([i for _, i in vectors])
        self.row = np.full(n_terms, len(used))
        self.row[used] = np.arange(len(used))
        self.most = self.impacts.max(axis=1)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents that reach ``least``, for a query whose terms come by falling weight."""
        rows = self.row[terms]
        held = rows < len(self.most) - 1
        rows, weights = rows[held], weights[held]
        rest = int(self.most[rows[HEAVY:]] @ weights[HEAVY:])
        if int(self.most[rows[:HEAVY]] @ weights[:HEAVY]) + rest < least:
            return self.ids[:0], self.ids[:0]
        score = weights[:HEAVY] @ self.impacts[rows[:HEAVY]]
        left = np.flatnonzero(score + rest >= least)
        score = score[left] + weights[HEAVY:] @ self.impacts[rows[HEAVY:, None], left]
        left, score = left[score >= least], score[score >= least]
        if len(score) > k:
            kth = np.partition(score, -k)[-k]
            left, score = left[score >= kth], score[score >= kth]
        return self.ids[left], score


def _search(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, queries, documents, total = shared.value
        lengths = np.array([math.sqrt(float(w @ w)) for _, w in queries])
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        least = np.ones(len(queries), np.int64)
        ids: list[int] = []
        vectors: list[tuple[np.ndarray, np.ndarray]] = []

        def meet() -> None:
            norms = np.array([math.sqrt(float(i @ i)) for _, i in vectors])
            order = np.argsort(-norms, kind="stable")
            for at in range(0, len(order), BUCKET_DOCS):
                of = order[at : at + BUCKET_DOCS]
                reach = lengths * norms[of[0]] * (1 + 1e-9)  # rounding must not lose a document
                bucket = Bucket(np.array(ids, np.int64)[of], [vectors[i] for i in of], len(numbers))
                for q in np.flatnonzero(reach >= least):
                    found, score = bucket.best(*queries[q], k, int(least[q]))
                    if len(found):
                        found, score = np.concatenate([best[q][0], found]), np.concatenate([best[q][1], score])
                        top = np.lexsort((found, -score))[:k]
                        best[q] = found[top], score[top]
                        if len(top) == k:
                            least[q] = score[top[-1]]
            ids.clear()
            vectors.clear()

        size = 0
        for batch in batches:
            for doc, (n, held, often) in zip(batch.column(0), _numbered((t.as_py() for t in batch.column(1)), numbers)):
                if len(held):
                    norm = FLAT + SLOPE * n * documents // total
                    ids.append(doc.as_py())
                    vectors.append((held, 1_000_000_000 * often // (1000 * often + 8 * norm)))
                    size += len(held)
                if size >= SHARD_TERMS:
                    meet()
                    size = 0
        if ids:
            meet()
        for q, (found, score) in enumerate(best):
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), q)), pa.array(found), pa.array(score)], ["query", "doc_id", "score"])

    return search


def _blocks(queries: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """The queries with their term counts, ``BLOCK_TERMS`` terms at a time."""
    block, size = [], 0
    for item, text in queries.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        terms = Counter(words(text))
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        if terms:
            block.append((item, terms))
            size += len(terms)
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the k best documents for each row of ``queries``, ties to the smaller doc_id.

    ``docs`` has ``doc_id``, an integer, and ``text``; ``queries`` has
    ``item_id`` and ``text``. Terms are runs of digits, letters and characters
    beyond ASCII, with A-Z lower-cased. A null or empty text has none: such a
    document counts nowhere, and such a query finds nothing. Only documents
    with a score above 0 are returned. Every row is a document or a query of
    its own, also if it repeats another. Documents with a null doc_id count in
    the statistics but are not returned.
    """
    spark = docs.sparkSession
    kind = queries.schema["item_id"].dataType.simpleString()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    parts = []
    for number, block in enumerate(_blocks(queries)):
        numbers = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in block))))}
        shared = spark.sparkContext.broadcast(numbers)
        counted = texts.select("text").mapInArrow(_statistics(shared), "term long, n long").groupBy("term").agg(F.sum("n"))
        counts = dict(counted.collect())  # one row for each term of the block at most
        shared.unpersist()
        documents, total = counts.get(-1, 0), counts.get(-2, 0)
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for t, i in numbers.items()}
        vectors = []
        for _, terms in block:
            heavy = sorted((t for t in terms if weight[t] and numbers[t] in counts), key=lambda t: (-weight[t] * terms[t], t))
            vectors.append((np.array([numbers[t] for t in heavy], np.int64), np.array([weight[t] * terms[t] for t in heavy], np.int64)))
        shared = spark.sparkContext.broadcast((numbers, vectors, documents, total))
        found = texts.where("doc_id is not null").mapInArrow(_search(shared, k), "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(block)], f"query long, item_id {kind}")
        parts.append(stored(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"), folder, f"block-{number}"))
        shared.unpersist()
    if not parts:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return spark.read.schema(parts[0].schema).parquet(*[f"{folder}/block-{i}" for i in range(len(parts))])
