"""Removal of multi-line passages that repeat across a corpus.

A document is cut into overlapping chunks: every two lines with text that
follow one another, with the blank lines between them. A passage of two or more
lines is repeated exactly if all its chunks are, so removing both lines of each
chunk that stands earlier in the corpus removes every repeated passage from its
first line to its last, whatever surrounds it. A line that repeats without a
neighbour stays.

Chunks are compared by the SHA-256 of their bytes, for which no two different
inputs with one digest are known. Counting them has a map-side part that
reduces a very common chunk to one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.columns import unused
from casewatch.sources.workspace import stored


def cut(lines: list[bytes]) -> tuple[list[int], list[bytes]]:
    """The places of the lines with text, and the digest of the chunk that starts at each but the last."""
    places = [i for i, line in enumerate(lines) if line.strip()]
    return places, [sha256(b"\n".join(lines[a : b + 1])).digest() for a, b in zip(places, places[1:])]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for at in range(0, len(ids), 500):
            found = [cut((t.as_py() or b"").split(b"\n"))[1] for t in texts[at : at + 500]]
            rows = np.repeat(np.arange(at, at + len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array([h for f in found for h in f], pa.binary())], ["doc_id", "hash"])


def without_repeated(text: bytes, drop: set[bytes], own: set[bytes], least_bytes: int = 0) -> tuple[bytes, int, int]:
    """What is left of a text, its number of lines and how many were removed.

    A passage, which is a run of such chunks, stays if its lines have fewer
    than ``least_bytes`` bytes.

    Chunks in ``drop`` are removed, and those in ``own`` where they stand again
    behind the end of their first occurrence. Blank lines go with the line
    before them, those at the start with the first line.
    """
    lines = text.split(b"\n")
    places, chunks = cut(lines)
    gone, first, run = [False] * len(places), {}, []
    for i, chunk in enumerate([*chunks, None]):
        if chunk in drop or chunk in own and i - first.setdefault(chunk, i) > 1:
            run.append(i)
        elif run:
            if sum(len(lines[places[at]]) for at in range(run[0], run[-1] + 2)) >= least_bytes:
                gone[run[0] : run[-1] + 2] = [True] * (len(run) + 1)
            run = []
    ends = [*places[1:], len(lines)]
    starts = [0, *places[1:]]
    left = [line for a, b, g in zip(starts, ends, gone) if not g for line in lines[a:b]] if places else lines
    return b"\n".join(left), len(lines), len(lines) - len(left)


def _without(text: Column, drop: Column, own: Column, least_bytes: int) -> Column:
    """:func:`without_repeated` of a text column; without any chunk to remove, a text stays as it is."""

    @F.pandas_udf("text string, n_lines long, n_removed long")
    def kept(texts: pd.Series, drops: pd.Series, owns: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, drop, own in zip(texts, drops, owns):
            if whole is None:
                rows.append((None, 0, 0))
            elif drop is None and own is None:
                rows.append((whole.decode("utf-8", "replace"), whole.count(b"\n") + 1, 0))
            else:
                left, total, removed = without_repeated(whole, set(drop), set(own), least_bytes)
                rows.append((left.decode("utf-8", "replace"), total, removed))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_removed"])

    return kept(text.cast("binary"), drop, own)


def remove_repeated_chunks(docs: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """``docs`` with the remaining text, and columns ``n_lines`` and ``n_removed_lines``.

    The first occurrence of a chunk is the one in the smallest doc_id, and the
    earliest there. A null text stays null with 0 lines; an empty text has one
    empty line. A text of which nothing is left becomes empty. Rows with a null
    doc_id are returned unchanged. Other columns are passed through, unless
    they have the names of the two added ones, which are replaced. Passages with
    lines of fewer than ``least_bytes`` bytes in all, like closing brackets, stay.
    """
    named = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    chunks = stored(named.mapInArrow(_chunks, f"doc_id {id_type}, hash binary"), folder, "chunks")
    counted = chunks.groupBy("hash").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    repeated = stored(counted.where("n > 1").select("hash", "first"), folder, "repeated")
    own_first = F.col("doc_id") == F.col("first")
    drop, own, kept = (unused(docs, name) for name in ("drop", "own", "kept"))
    marks = chunks.join(repeated, "hash").groupBy("doc_id").agg(
        F.collect_set(F.when(~own_first, F.col("hash"))).alias(drop), F.collect_set(F.when(own_first, F.col("hash"))).alias(own)
    )
    left = _without(F.col("text"), F.col(drop), F.col(own), least_bytes)
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    return docs.select(others).join(marks, "doc_id", "left").withColumn(kept, left).select(
        *[F.col(kept)["text"].alias("text") if c == "text" else F.col(c) for c in others],
        F.col(kept)["n_lines"].alias("n_lines"),
        F.col(kept)["n_removed"].alias("n_removed_lines"),
    )
