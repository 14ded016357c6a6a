"""Importance resampling against a plain computation over small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from casewatch.llm import resampling
from casewatch.sources.workspace import job_dir

WORDS = ["the", "Lamp", "river", "é42", "7", "x" * 90, "naïve"]


def features(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), [crc32(" ".join(found[a : a + n]).encode()) for n in (1, 2, 3) for a in range(len(found) - n + 1)]


@pytest.mark.parametrize("part_bytes", [1 << 20, 300, 10])
def test_every_run_of_words_has_the_crc_of_its_bytes(part_bytes, monkeypatch):
    monkeypatch.setattr(resampling, "PART_BYTES", part_bytes)
    rng = random.Random(2)
    texts = [None, "", " .\n", "One", "two words", "y" * 9000 + " z"] + [" ".join(rng.choices(WORDS, k=rng.randrange(50))) for _ in range(30)]
    found = [[] for _ in texts]
    for rows, crcs in resampling.features(None if t is None else t.encode() for t in texts):
        for row, crc in zip(rows.tolist(), crcs.tolist()):
            found[row].append(crc)
    assert [sorted(f) for f in found] == [sorted(features(t)[1]) for t in texts]


def drawn(docs, target, percent, least_words, n):
    counts = [Counter(crc % n for _, text in rows for crc in features(text)[1]) for rows in (docs, target)]
    s, t = counts
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + n) / ((s[b] + 1) * (t.total() + n)))) for b in range(n)]
    rows = {}
    for i, text in docs:
        words, crcs = features(text)
        weight = sum(gain[crc % n] for crc in crcs)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = words, len(crcs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    open_ = sorted((i for i, r in rows.items() if r[0] >= least_words), key=lambda i: (-rows[i][3], i))
    rank = {i: at + 1 for at, i in enumerate(open_[: len(open_) * percent // 100])}
    return {i: (*r[1:], rank.get(i)) for i, r in rows.items()}


def test_draw_equals_plain_computation(spark):
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(60)))) for i in range(300)] + [(300, None), (301, ""), (302, "the " * 5000)]
    docs += [(400 + i, docs[5][1]) for i in range(100)]  # copies
    target = [(i, " ".join(rng.choices(WORDS[:3], k=20))) for i in range(5)] + [(9, None)]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, score string").repartition(7)
    found = resampling.resample(table, spark.createDataFrame(target, "item_id long, text string"), job_dir(spark, "test"), percent=20)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == drawn(docs, target, 20, 20, resampling.BUCKETS)


def test_empty_tables_and_rows_without_an_id(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none, job_dir(spark, "test")).count() == 0
    docs = spark.createDataFrame([(None, "a " * 50), (1, "a " * 50), (1, "a " * 50)], "doc_id long, text string")
    found = sorted(resampling.resample(docs, none, job_dir(spark, "test"), percent=50).collect(), key=str)
    assert [(r.doc_id, r.n_features, r.rank) for r in found] == [(1, 147, 1), (1, 147, None), (None, 147, None)]
