"""Lexical search against scoring every document, over small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from casewatch.llm import lexical_search
from casewatch.sources.workspace import job_dir


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(c.total() > 0 for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for doc, counts in held:
            m = 25 + 75 * counts.total() * n_docs // total
            weights = ((math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))), counts[t]) for t in terms(text) if counts[t])
            score = sum(w * (1_000_000_000 * tf // (1000 * tf + 8 * m)) for w, tf in weights)
            if score and doc is not None:
                scores.append((-score, doc))
        rows += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def tables():
    """Skewed word use, copies, ties, null, empty and very long texts."""
    rng = random.Random(4)
    vocabulary = [f"w{i}é" for i in range(400)] + ["The", "42"]

    def text(n):
        return " ".join(vocabulary[int(rng.paretovariate(0.6)) % len(vocabulary)] for _ in range(n))

    docs = [(i, text(rng.randrange(1, 80))) for i in range(700)] + [(700, None), (701, ""), (702, "!?"), (703, text(20_000)), (None, text(30))]
    docs += [(1000 - i, docs[3][1]) for i in range(50)]
    queries = [(i, text(rng.randrange(1, 40))) for i in range(30)] + [(30, None), (31, "nowhere"), (None, "w3é w7é"), (0, "the THE the w5é"), (32, docs[3][1])]
    return docs, queries


@pytest.mark.parametrize("sizes", [{}, {"BUCKET_DOCS": 16, "SHARD_TERMS": 900, "HEAVY": 2, "BLOCK_TERMS": 60}])
def test_best_documents_equal_those_of_a_full_scan(spark, tables, sizes, monkeypatch):
    for name, size in sizes.items():
        monkeypatch.setattr(lexical_search, name, size)
    docs, queries = tables
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    found = lexical_search.search(table, spark.createDataFrame(queries, "item_id long, text string"), job_dir(spark, "test"), k=10)
    assert sorted(map(tuple, found.collect()), key=str) == scored(docs, queries, 10)


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "a")]))
    for docs, queries in ((none, none), (none, one), (one, none)):
        assert lexical_search.search(docs, queries, job_dir(spark, "test")).count() == 0
