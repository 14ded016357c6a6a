"""Importance resampling: draw the documents of a corpus that look most like a target text collection.

A document's features are its runs of one to three words, counted in hashed
buckets. How much more common a bucket is in the target than in the corpus is
the gain of its features, and a document weighs the sum of its gains. Seeded
Gumbel noise on the weights turns "the highest scores" into a random draw
without replacement in proportion to them.

The hash of a feature is the CRC-32 of its bytes. Each document is scanned once
with its words separated by one space, and the running CRC at every word end is
kept. The CRC of any run of words then follows from the two at its edges: the
one before the run is shifted over the run's length, a linear map over GF(2),
and cancelled from the one behind it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.decontaminate import WORD_BYTES
from casewatch.sources.workspace import stored

LONGEST = 3  # words in a feature
BUCKETS = 10_000
PART_BYTES = 1 << 20  # text looked at together
NEAR = 64  # lengths with a table of their own


def _step(crc: np.ndarray) -> np.ndarray:
    """The CRC register after one more zero byte."""
    for _ in range(8):
        crc = np.where(crc & 1, crc >> 1 ^ 0xEDB88320, crc >> 1)
    return crc


def _table(units: np.ndarray) -> np.ndarray:
    """A linear map, given by what it makes of the 32 single bits, as four tables of one byte each."""
    table = np.zeros((4, 256), np.int64)
    for bit in range(8):
        table[:, 1 << bit : 2 << bit] = table[:, : 1 << bit] ^ units.reshape(4, 8)[:, bit, None]
    return table


def _mapped(table: np.ndarray, at: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
    """``crc`` under the maps that start at the places ``at`` of ``table``."""
    out = table[at + (crc & 255)]
    for byte in (1, 2, 3):
        out ^= table[at + (256 * byte + (crc >> 8 * byte & 255))]
    return out


def _shift_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Shifts over 0 to ``NEAR - 1`` bytes, and over ``NEAR`` times each power of two up to 2**31 bytes."""
    units, near = 1 << np.arange(32, dtype=np.int64), []
    for _ in range(NEAR):
        near.append(_table(units))
        units = _step(units)
    far = []
    for _ in range(31 - NEAR.bit_length() + 1):
        far.append(_table(units).ravel())
        units = _mapped(far[-1], 0, units)
    return np.stack(near).ravel(), far


SHIFTS, FAR_SHIFTS = _shift_tables()


def shifted(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What is left of each CRC behind ``size`` more bytes."""
    crc = _mapped(SHIFTS, size % NEAR * 1024, crc)
    far = size // NEAR
    for k, table in enumerate(FAR_SHIFTS):
        if not (far >> k).any():
            break
        of = np.flatnonzero(far >> k & 1)
        crc[of] = _mapped(table, 0, crc[of])
    return crc


def _parts(text: bytes) -> Iterator[tuple[list[bytes], int]]:
    """The words of a text in parts; a part repeats the last words before it, and says how many."""
    text, at, before = text.translate(WORD_BYTES), 0, []
    while at < len(text):
        end = text.find(b" ", at + PART_BYTES) if len(text) - at > PART_BYTES else -1
        end = len(text) if end < 0 else end
        words = before + text[at:end].split()
        yield words, len(before)
        at, before = end, words[1 - LONGEST :]


def features(texts: Iterator[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every feature of the texts, some texts at a time, as its text's number and its CRC-32."""
    crcs, sizes, starts, rows, old = [], [], [], [], []

    def flush() -> tuple[np.ndarray, np.ndarray]:
        behind, size = np.array(crcs, np.int64), np.array(sizes, np.int64)
        first = np.array(starts, np.int64)
        part = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(behind))))
        before = np.concatenate([[0], behind[:-1]])
        before[first] = 0
        flipped = before ^ 0xFFFFFFFF  # now behind the separator as well
        before = SHIFTS[1024 + ((flipped ^ 32) & 255)] ^ flipped >> 8 ^ 0xFFFFFFFF
        end = np.cumsum(size)
        start = end - size + 1
        since, new = np.arange(len(behind)) - first[part], np.array(old, np.int64)[part]
        row, found = np.array(rows, np.int64)[part], []
        for more in range(LONGEST):
            last = np.flatnonzero((since >= more) & (since >= new))
            found.append((row[last], behind[last] ^ shifted(before[last - more], end[last] - start[last - more])))
        for kept in (crcs, sizes, starts, rows, old):
            kept.clear()
        return tuple(np.concatenate(f) for f in zip(*found))

    held = 0
    for row, text in enumerate(texts):
        for words, repeated in _parts(text or b""):
            if len(words) == repeated:
                continue
            crc = 0
            starts.append(len(crcs))
            rows.append(row)
            old.append(repeated)
            spaced = b"".join([b" ", b"\0 ".join(words)]).split(b"\0")
            crcs += [crc := crc32(word, crc) for word in spaced]
            sizes += map(len, spaced)
            held += len(words)
            if held >= PART_BYTES // 8:
                yield flush()
                held = 0
    if crcs:
        yield flush()


def _texts(column: pa.Array) -> Iterator[bytes | None]:
    return (text.as_py() for text in column)


def _counts(n_buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for _, crc in features(_texts(batch.column(0))):
                total += np.bincount(crc % n_buckets, minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return count


def bucket_counts(texts: DataFrame, n_buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(_counts(n_buckets), "bucket long, n long")
    total = np.zeros(n_buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # one row for each bucket at most
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = (((t + 1.0) * (all_corpus + n)) / ((s + 1.0) * (all_target + n)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weighed(gain: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            size, weight = np.zeros(n, np.int64), np.zeros(n, np.int64)
            for row, crc in features(_texts(batch.column(2))):
                size += np.bincount(row, minlength=n)
                weight += np.bincount(row, gain[crc % len(gain)], n).astype(np.int64)
            noise = [h.as_py() for h in batch.column(1)]
            noise = [None if h is None else math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))) for h in noise]
            score = [None if e is None else e + w for e, w in zip(noise, weight.tolist())]
            columns = [batch.column(0), pa.array(size), pa.array(weight), pa.array(score, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight", "score"])

    return weigh


def resample(docs: DataFrame, target: DataFrame, folder: str, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``, most alike first among those drawn.

    ``rank`` counts from 1 over the drawn documents: ``percent`` of those with
    at least ``least_words`` words, rounded down, by falling score and then by
    doc_id. It is null for the others. Both tables have a column ``text``; a
    null or empty text has no features and weighs 0. Rows that repeat a doc_id
    are documents of their own and share its noise. A row with a null doc_id
    has a null score and is never drawn. An empty table gives an empty table,
    and an empty target makes the rarest features gain most.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    noise = F.conv(F.substring(key, 1, 8), 16, 10).cast("long")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", noise.alias("noise"), F.col("text").cast("binary").alias("text"))
    scored = texts.mapInArrow(_weighed(gain), f"doc_id {kind}, n_features long, weight long, score long")

    # A text of n words, 2 at least, has 3n - 3 features.
    least = sum(max(0, least_words - k) for k in range(LONGEST))
    open_ = F.col("score").isNotNull() & (F.col("n_features") >= least)
    in_order = stored(scored, folder, "scored").withColumn("open", open_).orderBy(F.desc("open"), F.desc("score"), "doc_id", "weight")
    # The id holds a row's partition and its place in it: with the sizes of the partitions before, that is its rank.
    placed = stored(in_order.withColumn("at", F.monotonically_increasing_id()), folder, "in-order")
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("open").alias("n_open"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sizes = sizes.select(
        "part",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.floor(F.sum("n_open").over(everything) * percent / 100).alias("drawn"),
    )
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    ranked = placed.withColumn("part", part).join(F.broadcast(sizes), "part")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
