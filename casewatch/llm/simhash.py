"""Near-duplicate documents by SimHash fingerprints and a trie self-join.

A document's fingerprint has a bit set when more than half of the hashes of its
word shingles have it set. Two documents are linked when their fingerprints
differ in at most ``max_bits`` bits, and a component holds everything reachable
over links.

Copies share a fingerprint, so only distinct fingerprints are compared. With
``max_bits + 2`` blocks of bits, two linked fingerprints agree in at least two
blocks. Fingerprints are therefore dealt out by every pair of blocks, and those
that agree in a pair form one binary trie over their other bits. The join walks
pairs of trie nodes together, adds up the bits in which their paths differ and
drops a pair as soon as the sum is over the budget. A task returns links that
span each local component, not all pairs; the components of the whole corpus
come from :func:`casewatch.functions.graph.connected_components`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions.graph import connected_components
from casewatch.llm.columns import unused
from casewatch.sources.workspace import stored

SEED = 42
FRONTIER = 1 << 20  # pairs of trie nodes held at a time


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles; 0 without words.

    A-Z are lower-cased, words are split at ASCII white space, repeated
    shingles count each time, and a shorter text is a single shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    starts = range(max(1, len(words) - shingle + 1))
    joined = [b" ".join(words[i : i + shingle]) for i in starts]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in joined], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        rows = hashes[part : part + (1 << 16)]
        ones += np.unpackbits(rows.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int) -> Column:
    """The SimHash of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return hashed(text.cast("binary"))


def trie_links(keys: np.ndarray, starts: np.ndarray, bits: int, max_bits: int) -> np.ndarray:
    """For sorted distinct keys in groups, the smallest index that each key is linked with, over any number of links.

    ``starts`` are the groups' first indexes and their end; keys of one group
    form one trie over their lowest ``bits`` bits.
    """
    label = np.arange(len(keys))
    lo, hi = starts[:-1], starts[1:]
    many = hi - lo > 1
    root = np.stack([lo[many], hi[many], lo[many], hi[many], np.zeros(many.sum(), np.int64)])
    stack = [(bits - 1, root)]
    ones: dict[int, np.ndarray] = {}  # by bit: how many of the first i keys have it set
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            stack += [(bit, pairs[:, :FRONTIER]), (bit, pairs[:, FRONTIER:])]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= max_bits)
        label = _merge(label, a[near], b[near])
        pairs = pairs[:, ~single]
        if not pairs.shape[1] or bit < 0:
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        count = ones[bit]
        lo1, hi1, lo2, hi2, differing = pairs
        mid1, mid2 = hi1 - (count[hi1] - count[lo1]), hi2 - (count[hi2] - count[lo2])
        same = lo1 == lo2  # a node with itself: the mixed pair is needed once
        children = np.concatenate(
            [
                np.stack([lo1, mid1, lo2, mid2, differing]),
                np.stack([mid1, hi1, mid2, hi2, differing]),
                np.stack([lo1, mid1, mid2, hi2, differing + 1]),
                np.stack([mid1, hi1, lo2, mid2, differing + 1])[:, ~same],
            ],
            axis=1,
        )
        alive = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= max_bits)
        stack.append((bit - 1, children[:, alive]))
    return label


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of linked indexes; each label ends as the smallest index of its component."""
    while len(a):
        la, lb = label[a], label[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(label, jumped := label[label]):
            label = jumped
    return label


def _shard_links(max_bits: int, key_bits: int):
    """Links of all tries in a partition that is sorted by ``(pair, key)``; a trie may span record batches."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            keys = rows[1].astype(np.uint64)
            new = (np.diff(rows[0]) != 0) | (np.diff(keys >> np.uint64(64 - key_bits)) != 0)
            starts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(keys)]])
            label = trie_links(keys, starts, 64 - key_bits, max_bits)
            moved = np.flatnonzero(label != np.arange(len(label)))
            return pa.RecordBatch.from_arrays([pa.array(rows[2][moved]), pa.array(rows[2][label[moved]])], ["a", "b"])

        for batch in batches:
            new = np.stack([np.asarray(c).astype(np.int64) for c in batch.columns])
            rest = np.concatenate([rest, new], axis=1)
            trie = (rest[1].astype(np.uint64) >> np.uint64(64 - key_bits)).astype(np.int64)
            last = np.flatnonzero((rest[0] != rest[0, -1]) | (trie != trie[-1])) if rest.shape[1] else []
            if len(last):
                yield linked(rest[:, : last[-1] + 1])
                rest = rest[:, last[-1] + 1 :]
        if rest.shape[1]:
            yield linked(rest)

    return links


def _arranged(print_: Column, order: list[tuple[int, int]]) -> Column:
    """The bits of a fingerprint with its (start, width) blocks in another order."""
    parts = [F.shiftrightunsigned(print_, s).bitwiseAND(F.lit((1 << w) - 1)) for s, w in order]
    return reduce(lambda acc, x: F.shiftleft(acc, x[1][1]).bitwiseOR(x[0]), zip(parts[1:], order[1:]), parts[0])


def _components(docs: DataFrame, folder: str, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, tag, fingerprint)`` of every row, and ``(fingerprint, component, first)`` of every distinct fingerprint.

    ``component`` is the smallest fingerprint reachable. ``first`` is the
    smallest ``(doc_id, tag)`` with the fingerprint, where ``tag`` is a hash of
    the text; it is null if all its rows have a null doc_id, which link nothing.
    """
    tagged = docs.select("doc_id", F.xxhash64("text").alias("tag"), fingerprints(F.col("text"), shingle).alias("fingerprint"))
    prints = stored(tagged, folder, "prints")
    document = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "tag"))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(document).alias("first")), folder, "distinct")

    width = 64 // (max_bits + 2)
    blocks = [(i * width, width) for i in range(max_bits + 2)]
    left_over = [(len(blocks) * width, 64 - len(blocks) * width)] if 64 % len(blocks) else []
    keys = []
    for i, pair in enumerate(combinations(blocks, 2)):
        order = [*pair, *(b for b in blocks if b not in pair), *left_over]
        keys.append(F.struct(F.lit(i).cast("long").alias("pair"), _arranged(F.col("fingerprint"), order).alias("key")))
    dealt = (
        distinct.where("first is not null")
        .select(F.explode(F.array(*keys)).alias("k"), "fingerprint")
        .select("k.pair", "k.key", "fingerprint")
        .repartition("pair", F.shiftrightunsigned("key", 64 - 2 * width))
        .sortWithinPartitions("pair", F.col("key").bitwiseXOR(F.lit(-(1 << 63))))  # unsigned order
    )
    links = dealt.mapInArrow(_shard_links(max_bits, 2 * width), "a long, b long")
    components = connected_components(links, folder).toDF("fingerprint", "component")
    named = distinct.join(components, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first"
    )
    return prints, stored(named, folder, "named")


def near_duplicates(docs: DataFrame, folder: str, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id among all documents reachable over
    fingerprints at most ``max_bits`` bits apart. A text that is null or has no
    words has fingerprint 0 and is linked like any other. Different texts under
    one doc_id are different documents. An empty table gives an empty table.
    ``folder`` takes the intermediate tables.
    """
    prints, named = _components(docs, folder, shingle, max_bits)
    ids = stored(named.groupBy("component").agg(F.min("first.doc_id").alias("component_id")), folder, "ids")
    of_prints = stored(named.join(ids, "component").select("fingerprint", "component_id"), folder, "of-prints")
    return prints.join(of_prints, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, folder: str, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates: of each component, the one with the smallest doc_id.

    Rows that repeat both doc_id and text count as one document, of which one
    row stays; different texts under one doc_id are ordered by a hash. Rows
    with a null doc_id all stay.
    """
    _, named = _components(docs, folder, shingle, max_bits)
    first = named.where("first is not null").groupBy("component").agg(F.min("first").alias("first")).select("first.*")
    tag = unused(docs, "tag")
    tagged = docs.where("doc_id is not null").withColumn(tag, F.xxhash64("text"))
    kept = tagged.join(stored(first, folder, "first").withColumnRenamed("tag", tag), ["doc_id", tag], "left_semi")
    return kept.dropDuplicates(["doc_id", tag]).select(docs.columns).unionAll(docs.where("doc_id is null"))
