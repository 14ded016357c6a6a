"""Removal of every stretch of text that stands earlier in the corpus, found with suffix arrays.

A byte is removed if a string of ``LENGTH`` bytes around it also starts
earlier. To compare only what can be equal, each such window is named by an
anchor: the piece of ``GRAM`` bytes in it with the smallest hash. Equal windows
have equal anchors, and neighbouring windows mostly share theirs, so a text
falls into short stretches with one anchor each. Stretches whose anchor is
unique in the corpus need no further look.

The others are grouped by anchor and SHA-256. All occurrences of a stretch but
the first are removed whole. The first occurrences go to shards by anchor, in
corpus order. A shard's suffix array and common prefixes give its equal
windows; a group of one anchor that is too large for a shard is cut into
several, and each looks up its windows in those before it by binary search.

An anchor in a passage that very many documents share has a different stretch
in each of them at the passage's edges. Where these exceed ``GROUP_BYTES``, one
task can't hold them, and each of their windows is looked up by its own SHA-256.

Only places and digests are shuffled until it is known which stretches a shard
needs. Tables and shuffle files are deleted once the next table is written.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.suffix_array import common_prefixes, suffix_array
from casewatch.sources.workspace import discard, short_lived_shuffles, stored

LENGTH = 100
GRAM = 32
PLACES = np.uint64((1 << 20) - 1)
SLICE = int(PLACES) - LENGTH  # bytes of a text looked at together
SHARD_BYTES = 1 << 20
GROUP_BYTES = 1 << 25  # stretches of one anchor that a task looks up together
FLUSH = 1 << 15  # stretches passed on at a time
PACKED = 7  # symbols in the first sort key
PLACE = "doc_id", "tag", "start"


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first byte and end of each stretch; together they hold every window of the text once."""
    parts = [_stretches(text[at : at + SLICE + LENGTH - 1], at) for at in range(0, max(1, len(text) - LENGTH + 1), SLICE)]
    return tuple(np.concatenate(p) for p in zip(*parts))


def _stretches(text: bytes, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    value = np.frombuffer(text, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        value = value[:-width] << np.uint64(8 * width) | value[width:]
    for width in (8, 16):  # hashes of twice the width each time, up to GRAM
        value = value[:-width] * np.uint64(0x9E3779B97F4A7C15) + value[width:]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xBF58476D1CE4E5B9)
    # The low bits give way to the place: the smallest number is the smallest hash, and the leftmost if equal.
    least = value & ~PLACES | np.arange(len(value), dtype=np.uint64)
    width, grams = 1, LENGTH - GRAM + 1
    while width < grams:  # over all places of a window
        step = min(width, grams - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & PLACES).view(np.int64)
    heads = np.flatnonzero(np.diff(place, prepend=-1))
    ends = np.append(heads[1:], len(place)) + LENGTH - 1
    return value[place[heads]].view(np.int64), heads + offset, ends + offset


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(batch.column(2)):
            anchor = np.unique(stretches(text.as_py())[0], return_counts=True)
            found.append(anchor)
            rows.append(np.full(len(anchor[0]), row))
        if rows:
            anchor, n = (np.concatenate(c) for c in zip(*found))
            of = batch.select([0, 1]).take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(n), *of.columns], ["anchor", "n", "doc_id", "tag"])


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, size and digest of the stretches whose anchors are repeated; a few texts at a time."""
    names = ["anchor", "name", "doc_id", "tag", "start", "size"]
    for batch in batches:
        rows, found, digests = [], [], []

        def flush() -> pa.RecordBatch:
            of = batch.select([0, 1]).take(pa.array(np.concatenate(rows)))
            anchor, start, size = (pa.array(np.concatenate(c)) for c in zip(*found))
            out = pa.RecordBatch.from_arrays([anchor, pa.array(digests, pa.binary()), *of.columns, start, size], names)
            for part in (rows, found, digests):
                part.clear()
            return out

        for row, (text, repeated) in enumerate(zip(batch.column(2), batch.column(3))):
            text = text.as_py()
            anchor, start, end = stretches(text)
            at = np.flatnonzero(np.isin(anchor, repeated.values.to_numpy()))
            for part in range(0, len(at), FLUSH):
                of = at[part : part + FLUSH]
                rows.append(np.full(len(of), row))
                found.append((anchor[of], start[of], end[of] - start[of]))
                digests += [sha256(text[a:b]).digest()[:16] for a, b in zip(start[of].tolist(), end[of].tolist())]
                if len(digests) >= FLUSH:
                    yield flush()
        if rows:
            yield flush()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that are asked for in a list with each text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            asked = part.column(3)
            row = np.repeat(np.arange(part.num_rows), asked.value_lengths().to_numpy())
            anchor, start, size, large = asked.flatten().flatten()
            texts = part.column(2).to_pylist()
            cut = [texts[r][a : a + n] for r, a, n in zip(row.tolist(), start.to_pylist(), size.to_pylist())]
            of = part.select([0, 1]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([anchor, pa.array(cut, pa.binary()), *of.columns, start, large], ["anchor", "stretch", "doc_id", "tag", "start", "large"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and place of every window of the stretches."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            texts = part.column(0).to_pylist()
            counts = np.array([len(t) - LENGTH + 1 for t in texts])
            row = np.repeat(np.arange(len(texts)), counts)
            within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            digests = [sha256(texts[r][i : i + LENGTH]).digest()[:16] for r, i in zip(row.tolist(), within.tolist())]
            of = part.select([1, 2]).take(pa.array(row))
            start = part.column(3).to_numpy()[row] + within
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), *of.columns, pa.array(start)], ["name", "doc_id", "tag", "start"])


class Shard:
    """Stretches in corpus order, with the sorted places of their windows."""

    def __init__(self, found: list[bytes]):
        sizes = np.array([len(s) + 1 for s in found])
        self.ends = np.cumsum(sizes)
        self.text = np.frombuffer(b"\0".join(found) + b"\0", np.uint8).astype(np.int64) + 1
        self.text[self.ends - 1] = 0
        padded = np.append(self.text, np.zeros(PACKED, np.int64))
        packed = np.zeros(len(self.text), np.int64)
        for i in range(PACKED):
            packed = packed * 257 + padded[i : i + len(self.text)]
        order, _ = suffix_array(packed, LENGTH, PACKED)
        new = common_prefixes(self.text, order, LENGTH, packed, PACKED) < LENGTH
        whole = np.repeat(self.ends, sizes) - 1 - np.arange(len(self.text)) >= LENGTH
        group = np.cumsum(new)[whole[order]]
        self.order = order[whole[order]]
        self.heads = np.flatnonzero(np.diff(group, prepend=-1))
        self.group = np.cumsum(np.diff(group, prepend=-1) != 0) - 1

    def repeated(self, before: list[Shard]) -> np.ndarray:
        """Places of the windows that stand earlier in this shard or anywhere in those before."""
        first = np.minimum.reduceat(self.order, self.heads) if len(self.heads) else self.order
        old = np.zeros(len(first), bool)
        for shard in before:
            for at in range(0, len(first), 1 << 15):
                old[at : at + (1 << 15)] |= shard.has(self.text[first[at : at + (1 << 15), None] + np.arange(LENGTH)])
        return np.sort(self.order[(self.order != first[self.group]) | old[self.group]])

    def has(self, windows: np.ndarray) -> np.ndarray:
        """Binary search for all windows at once."""
        places = self.order[self.heads]
        low, high, found = np.zeros(len(windows), np.int64), np.full(len(windows), len(places)), np.zeros(len(windows), bool)
        while len(open_ := np.flatnonzero((low < high) & ~found)):
            middle = (low[open_] + high[open_]) // 2
            here, own = self.text[places[middle][:, None] + np.arange(LENGTH)], windows[open_]
            at = (here != own).argmax(axis=1)
            rows = np.arange(len(open_))
            less, more = here[rows, at] < own[rows, at], here[rows, at] > own[rows, at]
            found[open_] = ~less & ~more
            low[open_[less]] = middle[less] + 1
            high[open_[more]] = middle[more]
        return found


def _shard_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed spans of first occurrences, which come sorted by anchor and place in the corpus."""
    before: list[Shard] = []  # earlier parts of the anchor group that goes on
    rows: list[tuple] = []
    size, last = 0, None

    def spans() -> pa.RecordBatch:
        shard = Shard([r[1] for r in rows])
        at = shard.repeated(before)
        before.append(shard)
        row = np.searchsorted(shard.ends, at, side="right")
        new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
        stop = np.append(new[1:], len(at))[: len(new)] - 1
        base = np.concatenate([[0], shard.ends])[row[new]]
        doc, tag, start = (np.array([r[i] for r in rows], np.int64)[row[new]] for i in (2, 3, 4))
        columns = doc, tag, start + at[new] - base, start + at[stop] - base + LENGTH
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "tag", "a", "b"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and row[2:] == rows[-1][2:] and row[0] == last:  # from a repeated row
                continue
            if size >= SHARD_BYTES:
                yield spans()
                if row[0] != last:
                    before.clear()
                elif rows[0][0] != last:  # only the group that goes on is looked up again
                    before[:] = [Shard([r[1] for r in rows if r[0] == last])]
                rows.clear()
                size = 0
            elif before and row[0] != last:
                yield spans()
                before.clear()
                rows.clear()
                size = 0
            rows.append(row)
            size += len(row[1])
            last = row[0]
    if rows:
        yield spans()


def _without(text: Column, spans: Column) -> Column:
    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, gone in zip(texts, removed):
            whole, left, end, runs = whole or b"", [], 0, 0
            for s in sorted((s["a"], s["b"]) for s in gone) if gone is not None else ():
                if s[0] > end or not runs:
                    left.append(whole[end : s[0]])
                    runs += 1
                end = max(end, s[1])
            kept = b"".join([*left, whole[end:]])
            rows.append((kept, len(whole) - len(kept), runs))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return cut(text, spans)


def _later(found: DataFrame, size: Column, firsts: DataFrame) -> DataFrame:
    """Spans of all rows whose name stands at an earlier place as well."""
    again = found.join(firsts.where("n > 1").select("name", "first"), "name")
    return again.where(F.struct(*PLACE) != F.col("first")).select("doc_id", "tag", F.col("start").alias("a"), (F.col("start") + size).alias("b"))


def remove_repeated_text(docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, n_bytes, kept, n_removed, n_spans)`` for every row of ``docs``; ``kept`` has the remaining bytes.

    The corpus is in the order of doc_id. A null text counts as empty. Rows
    that repeat both id and text are one document, and each shows its result;
    different texts under one id are ordered by a hash. Rows with a null
    doc_id are neither searched nor changed. An empty table gives an empty one.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    tagged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), data.alias("text")).withColumn("tag", F.xxhash64("text"))
    with short_lived_shuffles(docs.sparkSession):
        spans = _repeated_spans(tagged.where(f"doc_id is not null and octet_length(text) >= {LENGTH}").select("doc_id", "tag", "text"), folder)
    joined = tagged.join(spans, ["doc_id", "tag"], "left").withColumn("r", _without(F.col("text"), F.col("spans")))
    return joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "r.*")


def _repeated_spans(texts: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, tag, spans)``: for each text with repeated bytes the spans that hold them, which may overlap."""
    spark = texts.sparkSession
    anchors = stored(texts.mapInArrow(_anchors, "anchor long, n long, doc_id long, tag long"), folder, "anchors")
    repeated = stored(anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), folder, "repeated")
    lists = stored(anchors.join(repeated, "anchor").groupBy("doc_id", "tag").agg(F.collect_set("anchor").alias("repeated")), folder, "lists")
    discard(spark, folder, "anchors", "repeated")
    kind = "anchor long, name binary, doc_id long, tag long, start long, size long"
    found = texts.join(lists, ["doc_id", "tag"]).select("doc_id", "tag", "text", "repeated").mapInArrow(_named, kind)
    found = stored(found, folder, "stretches")
    discard(spark, folder, "lists")

    # Equal stretches have equal anchors, so their digest alone groups them.
    firsts = found.groupBy("name").agg(F.min(F.struct(*PLACE)).alias("first"), F.min("anchor").alias("anchor"), F.min("size").alias("size"), F.count("*").alias("n"))
    firsts = stored(firsts, folder, "firsts")
    # Windows of one stretch all differ, since its anchor stands elsewhere in each: an anchor with one stretch needs no shard.
    groups = firsts.groupBy("anchor").agg(F.count("*").alias("k"), (F.sum("size") > GROUP_BYTES).alias("large")).where("k > 1")
    groups = stored(groups.select("anchor", "large"), folder, "groups")
    asked = firsts.join(groups, "anchor").groupBy("first.doc_id", "first.tag").agg(F.collect_list(F.struct("anchor", "first.start", "size", "large")).alias("asked"))
    kind = "anchor long, stretch binary, doc_id long, tag long, start long, large boolean"
    cut = stored(texts.join(asked, ["doc_id", "tag"]).mapInArrow(_cut, kind), folder, "cut")

    in_order = cut.where("not large").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "tag", "start")
    spans = in_order.select("anchor", "stretch", "doc_id", "tag", "start").mapInArrow(_shard_spans, "doc_id long, tag long, a long, b long")
    spans = spans.unionAll(_later(found, F.col("size"), firsts))
    tables = ["stretches", "firsts", "groups", "cut"]
    if not groups.where("large").isEmpty():
        windows = cut.where("large").select("stretch", "doc_id", "tag", "start").mapInArrow(_windows, "name binary, doc_id long, tag long, start long")
        windows = stored(windows, folder, "windows")
        of_windows = stored(windows.groupBy("name").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n")), folder, "of-windows")
        spans = spans.unionAll(_later(windows, F.lit(LENGTH), of_windows))
        tables += ["windows", "of-windows"]
    spans = stored(spans.groupBy("doc_id", "tag").agg(F.collect_set(F.struct("a", "b")).alias("spans")), folder, "spans")
    discard(spark, folder, *tables)
    return spans
