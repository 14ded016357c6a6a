"""Document operators against brute force over small made-up texts, with odd rows among them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from casewatch.llm import bpe, decontaminate, language, line_chunks, quality, repeated_text, simhash
from casewatch.sources.workspace import job_dir

WORDS = "the of and river stone café über naïve 42 lamp walks under bright green 7th hill window paper".split()


def prose(rng, n):
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: null, empty, blank, periodic, one very long, copies, and passages that several share."""
    rng = random.Random(5)
    shared = [prose(rng, 60) for _ in range(3)]
    rows = [None, "", " \n ", "a" * 700, "x", "é" * 60, prose(rng, 20_000)]
    rows += [prose(rng, rng.randrange(5, 80)) + rng.choice(shared) + prose(rng, rng.randrange(80)) for _ in range(40)]
    rows += [rows[10], rows[10], rows[11] + "!", "b" * 99, "b" * 100, "b" * 101]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with columns whose names the operators also use."""
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_lines int").repartition(5)


def removed_by_hand(texts):
    seen, result = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = [True] * 100
            seen.add(window)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        result[i] = (len(data), bytes(b for b, g in zip(data, gone) if not g), sum(gone), runs)
    return result


@pytest.mark.parametrize("sizes", [{}, {"SHARD_BYTES": 300}, {"GROUP_BYTES": 300}, {"GROUP_BYTES": 1000, "SHARD_BYTES": 500}])
def test_text_that_stands_earlier_is_removed(spark, docs, texts, sizes, monkeypatch):
    for name, size in sizes.items():
        monkeypatch.setattr(repeated_text, name, size)
    found = repeated_text.remove_repeated_text(docs, job_dir(spark, "test")).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) for r in found} == removed_by_hand(texts)


def test_groups_larger_than_a_shard_are_looked_up_in_earlier_shards(monkeypatch):
    import pyarrow as pa

    rng = random.Random(8)
    passage = rng.randbytes(120)
    rows = [(7, rng.randbytes(40) + passage, i, 0, 0) for i in range(9)]
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 400)
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["anchor", "stretch", "doc_id", "tag", "start"])
    spans = [r for b in repeated_text._shard_spans(iter([batch])) for r in b.to_pylist()]
    assert spans == [{"doc_id": i, "tag": 0, "a": 40, "b": 160} for i in range(1, 9)]


def test_ids_are_those_of_the_rank_file_and_decode_to_the_text(docs, texts, spark):
    import os

    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    model = bpe.shared_model(spark)
    found = {r.doc_id: list(r.ids) for r in docs.select("doc_id", bpe.token_ids(F.col("text"), model).alias("ids")).collect()}
    assert {r.doc_id: (r.n_tokens, r.token_ids) for r in bpe.encode_documents(docs, model).collect()} == {i: (len(t), t) for i, t in found.items()}
    assert found == {i: plain.encode_ordinary(t or "") for i, t in texts.items()}
    codec = bpe.Codec(model.value)
    odd = ["\x00 \t\n  a", "<|endoftext|>", "👩‍👩‍👧 \u00a0 \u3000x", "don't  stop\r\n\r\n", " " * 50]
    assert [codec.decode(ids).decode() for ids in codec.encode(odd)] == odd
    assert [len(ids) // 4 for ids in codec.encode(odd)] == [len(plain.encode_ordinary(t)) for t in odd]


def test_benchmark_words_are_hit_wherever_a_window_stands(spark, docs, texts):
    items = {"a": texts[12][:300], "b": "bright", "c": None, "d": "", "e": texts[12][:300], "f": "no such words anywhere"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    own = {i: decontaminate.words((t or "").encode()) for i, t in texts.items()}
    expected = {}
    for doc, ws in own.items():
        hit, names = set(), set()
        for name, item in items.items():
            iw = decontaminate.words((item or "").encode())
            n = min(10, len(iw))
            windows = {tuple(iw[i : i + n]) for i in range(len(iw) - n + 1)} if n else set()
            for at in range(len(ws) - n + 1 if n else 0):
                if tuple(ws[at : at + n]) in windows:
                    hit.update(range(at, at + n))
                    names.add(name)
        expected[doc] = (len(ws), len(hit), names)
    found = decontaminate.find_benchmark_text(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, {m.item_id for m in r.matches}) for r in found} == expected
    clean = decontaminate.without_benchmark_text(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, n, _) in expected.items() if not n}


def test_benchmark_texts_without_an_id_are_hit_too(spark):
    docs = spark.createDataFrame([(1, "so the answer is four then"), (2, "nothing of it")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "The answer is four"), ("a", "answer is")], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, [m.item_id for m in r.matches]) for r in decontaminate.find_benchmark_text(docs, benchmark).collect()}
    assert found == {1: (4, ["a"]), 2: (0, [])}
    assert [r.doc_id for r in decontaminate.without_benchmark_text(docs, benchmark).collect()] == [2]


def test_fingerprints_within_two_bits_are_one_group(spark, docs, texts):
    prints = {i: simhash.fingerprint(t and t.encode(), 3) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(docs, job_dir(spark, "test")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}
    assert sorted(r.doc_id for r in simhash.one_of_each_group(docs, job_dir(spark, "test")).collect()) == sorted(set(group.values()))


def test_documents_without_an_id_or_with_a_shared_one_are_not_lost(spark):
    rng = random.Random(8)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    rows = [(None, a), (None, b), (1, b), (1, c), (1, c), (2, c), (3, d), (4, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.one_of_each_group(docs, job_dir(spark, "test")).collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (1, b), (1, c), (3, d)], key=str)


def test_repeated_passages_of_lines_go_and_first_ones_stay(spark):
    rng = random.Random(2)
    passage = "\n".join(f"shared line {i} {rng.random()}" for i in range(40))
    rows = [(i, f"own start {i}\n{passage}\nown end {i}") for i in range(5)] + [(8, None), (9, ""), (None, passage), (10, "same\nsame")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(docs, job_dir(spark, "test")).collect()}
    assert found[0].text == rows[0][1] and found[None].text == passage and found[8].text is None and found[9].text == ""
    for i in range(1, 5):
        assert found[i].n_removed_lines > 20
        assert f"own start {i}" in found[i].text and f"own end {i}" in found[i].text
        assert found[i].text.count("\n") + 1 == found[i].n_lines - found[i].n_removed_lines


def test_short_passages_go_whole_and_single_lines_stay(spark):
    passages = {n: "\n\n".join(f"passage of {n}, line {i}" for i in range(n)) for n in range(1, 9)}
    around = lambda i, n: (f"own start {i} {n}", f"own end {i} {n}")
    rows = [(i, "\n".join("\n".join([around(i, n)[0], passages[n], around(i, n)[1]]) for n in passages)) for i in range(3)]
    rows += [(5, passages[2] + "\n"), (6, "a\na\na"), (7, "b\nc\n\nx\nb\nc\n\ny"), (8, "\n \n"), (9, "\n \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed_lines) for r in line_chunks.remove_repeated_chunks(docs, job_dir(spark, "test")).collect()}
    assert found[0] == (rows[0][1], 0)
    for i in (1, 2):
        left = [line for n in passages for line in (around(i, n)[0], *[passages[1]] * (n == 1), around(i, n)[1])]
        assert found[i] == ("\n".join(left), sum(2 * n - 1 for n in range(2, 9)))
    assert [found[i] for i in range(5, 10)] == [("", 4), ("a\na\na", 0), ("b\nc\n\nx\ny", 3), ("\n \n", 0), ("\n \n", 0)]


def test_a_least_length_spares_brackets_but_no_passages(spark):
    passage = "\n".join(f"a line that many documents share, number {i}" for i in range(3))
    rows = [(i, f"own {i}\n}}\n}}\nmore {i}\n{passage}\nend {i}", "d", "o", 1) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, drop string, own string, kept int")
    found = line_chunks.remove_repeated_chunks(docs, job_dir(spark, "test"), least_bytes=60)
    assert found.columns == [*docs.columns, "n_lines", "n_removed_lines"]
    assert [r.text for r in found.orderBy("doc_id").collect()] == [rows[0][1], *(f"own {i}\n}}\n}}\nmore {i}\nend {i}" for i in (1, 2))]
    tagged = docs.withColumn("tag", F.lit("t"))
    assert {r.tag for r in simhash.one_of_each_group(tagged, job_dir(spark, "test")).collect()} == {"t"}


def test_languages_of_plain_and_mixed_texts(spark):
    north, south = "quick brown fox jumps over lazy dogs".split(), "il gatto nero dorme sotto una sedia".split()
    rng = random.Random(1)
    said = lambda words, n: " ".join(rng.choices(words, k=n))
    known = [("n", said(north, 30)) for _ in range(20)] + [("s", said(south, 30)) for _ in range(20)] + [("g", "αβγ δεζ ηθι")] * 3 + [(None, "x")]
    model = language.fit(spark.createDataFrame(known, "lang string, text string"))
    rows = [(0, said(north, 9)), (1, said(south, 9)), (2, said(north, 20) + " " + said(south, 40)), (3, None), (4, ""), (5, "12 !"), (6, "ηθι")]
    docs = spark.createDataFrame(rows, "id int, text string")
    found = {r.id: r.l for r in docs.select("id", language.languages(F.col("text"), model, spark).alias("l")).collect()}
    assert [found[i].lang for i in range(7)] == ["n", "s", "s", "und", "und", "und", "g"]
    assert [s.lang for s in found[2].spans] == ["n", "s"]
    nothing = language.fit(spark.createDataFrame([], "lang string, text string"))
    assert {r.l.lang for r in docs.select(language.languages(F.col("text"), nothing, spark).alias("l")).collect()} == {"und"}


def test_viterbi_equals_the_best_of_all_paths():
    from itertools import product

    import numpy as np

    rng = np.random.default_rng(4)
    for n in range(1, 8):
        scores, penalty = rng.normal(size=(n, 3)), rng.choice([0.0, 0.7, 2.0], n)
        value = lambda path: sum(scores[i, l] - (penalty[i] if i and l != path[i - 1] else 0) for i, l in enumerate(path))
        best = max(product(range(3), repeat=n), key=value)
        assert value(language.viterbi(scores, penalty).tolist()) == pytest.approx(value(best))


def test_quality_separates_held_out_texts_and_scores_every_text(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 80) if i % 2 else "$$ BUY BUY BUY 99 ## " * rng.randrange(3, 20), i % 2) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    measured = docs.select("doc_id", "quality", quality.text_statistics(F.col("text")).alias("x"))
    model = quality.fit_on_labels(measured, docs.select("doc_id", "quality"))
    scored = measured.select("quality", quality.held_out(F.col("doc_id")).alias("held_out"), quality.scores(F.col("x"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scored)
    unseen = [r for r in scored if r.held_out and r.quality is not None]
    assert sum((r.s >= 0.5) == (r.quality == 1) for r in unseen) > 0.95 * len(unseen)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    folder = job_dir(spark, "test")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    for result in (
        repeated_text.remove_repeated_text(none, folder),
        line_chunks.remove_repeated_chunks(none, folder),
        simhash.near_duplicates(none, folder),
        decontaminate.find_benchmark_text(none, benchmark),
    ):
        assert result.count() == 0
    assert decontaminate.without_benchmark_text(docs, benchmark).count() == docs.count()


def test_common_prefixes_in_steps_of_several_symbols():
    import numpy as np

    from casewatch.llm.suffix_array import common_prefixes, suffix_array

    rng = random.Random(9)
    text = np.array([rng.randrange(1, 3) for _ in range(300)] * 2 + [0] + [1] * 40)
    packed = sum(np.append(text, np.zeros(4, int))[i : i + len(text)] * 3 ** (3 - i) for i in range(4))
    order, _ = suffix_array(text, 1000)
    suffixes = [tuple(text[i:]) for i in order]
    assert suffixes == sorted(suffixes)
    by_hand = [0] + [next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(suffixes, suffixes[1:])]
    assert common_prefixes(text, order, 1000).tolist() == common_prefixes(text, order, 1000, packed, 4).tolist() == by_hand
