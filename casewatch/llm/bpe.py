"""Byte-level BPE with the sentencepiece engine.

A rank file (one base64 token and its rank per line) is written straight into a
sentencepiece model: each byte becomes one character, each token a piece scored
by its negative rank, and normalisation is switched off. Merging the best-scored
pair first is then the same as merging the lowest rank first.

A text is cut by the split pattern and each match is encoded by itself. Since
the pattern lets a single space join only what follows it, text between single
spaces is cut alike wherever it stands, and its ids are kept for the next time.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
KEPT = 500_000  # pieces of text whose ids a worker remembers
LONG = 64  # characters from which a piece of text is not remembered
GROUP = 1 << 20  # characters of text encoded at a time
SOME = 500  # documents whose ids are passed on together


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def model_of(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model with the tokens as pieces, in the order of their ranks.

    Ranks must count from 0 without gaps; the piece behind the last is the unknown one, which no text reaches.
    """
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("the ranks of a vocabulary must count from 0 without gaps")

    def number(value: int) -> bytes:
        out = bytearray()
        while value > 127:
            out.append(value & 127 | 128)
            value >>= 7
        return bytes([*out, value])

    def field(key: int, value: int | float | bytes) -> bytes:
        if isinstance(value, float):
            return number(key << 3 | 5) + struct.pack("<f", value)
        if isinstance(value, int):
            return number(key << 3) + number(value)
        return number(key << 3 | 2) + number(len(value)) + value

    def piece(text: str, score: float, kind: int) -> bytes:
        return field(1, field(1, text.encode()) + field(2, score) + field(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(_letters(t), -float(rank), normal) for rank, t in enumerate(tokens)]
    trainer = field(3, bpe) + field(40, len(tokens)) + field(41, (1 << 64) - 1) + field(42, (1 << 64) - 1) + field(43, (1 << 64) - 1)
    normaliser = field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 0)
    return b"".join(pieces) + piece("<unk>", 0.0, unknown) + field(2, trainer) + field(3, normaliser)


def _letters(token: bytes) -> str:
    """One character for each byte, from U+0100 on."""
    return (np.frombuffer(token, np.uint8).astype("<u2") + np.uint16(0x100)).tobytes().decode("utf-16-le")


class Codec:
    """Encodes texts to ids, as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, model: bytes):
        self.engine = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.unknown = self.engine.unk_id()
        names = [self.engine.id_to_piece(i) for i in range(self.unknown)]
        self.tokens = [bytes(ord(c) - 0x100 for c in name) for name in names]
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}
        #: Tokens that merging does not build from their own bytes: they hold only where they are a whole match.
        self.whole: dict[bytes, int] = {}
        texts = {t: i for i, t in enumerate(self.tokens) if b"\xff" not in t}
        for token, ids in zip(texts, self._merged(list(texts))):
            if len(ids) != 4:
                self.whole[token] = texts[token]

    def _merged(self, matches: list[bytes]) -> list[bytes]:
        """Ids of each match by merging.

        The engine gets many at once. Between them stands the byte FF, which no
        text has, as a character without a piece, so that no merge crosses it.
        """
        ids, at = [], 0
        while at < len(matches):
            size, end = 0, at
            while end < len(matches) and (end == at or size < 1 << 18):
                size += len(matches[end])
                end += 1
            ids += [*self.engine.encode(_letters(b"\xff".join(matches[at:end])).replace("\u01ff", "\n")), self.unknown]
            at = end
        ids = np.array(ids, "<u4")
        ends = np.flatnonzero(ids == self.unknown)
        packed = ids.tobytes()
        return [packed[4 * a : 4 * b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist())]

    def _learn(self, parts: list[str]) -> None:
        matches, ends = [], []
        for part in parts:
            if part.isalpha() or part[0] == " " and part[1:].isalpha():
                matches.append(part.encode())
            else:
                matches += [m.encode() for m in self.split(part)]
            ends.append(len(matches))
        ids = self._merged(matches)
        if self.whole:
            ids = [self.whole[m].to_bytes(4, "little") if m in self.whole else i for m, i in zip(matches, ids)]
        for part, a, b in zip(parts, [0, *ends], ends):
            self.known[part] = ids[a] if b - a == 1 else b"".join(ids[a:b])

    def _parts(self, text: str) -> list[str]:
        if "  " in text:  # the pattern looks into runs of spaces from both sides
            return self.split(text)
        first, *rest = text.split(" ")
        return [*([first] if first else []), *[" " + r for r in rest]]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text; none for a null or empty one."""
        group, size = [], 0
        for text in texts:
            group.append(self._parts(text) if text else [])
            size += len(text or "")
            if size >= GROUP:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)

    def _encode(self, group: list[list[str]]) -> list[bytes]:
        if len(self.known) > KEPT:
            self.known.clear()
        new = [part for part in set().union(*group) if part not in self.known]
        self._learn(new)
        ids = [b"".join(map(self.known.__getitem__, parts)) for parts in group]
        for part in new:
            if len(part) >= LONG:
                del self.known[part]
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def shared_model(spark: SparkSession, folder: str | None = None, name: str = VOCABULARY):
    """The model of a rank file, broadcast to the executors; its size is that of the vocabulary.

    ``folder`` is where the driver finds the file; by default the one that TOKENIZER_DIR names.
    """
    return spark.sparkContext.broadcast(model_of(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))))


def token_ids(text: Column, model) -> Column:
    """The ids of a text column as arrays; a null text has none."""

    @F.pandas_udf("array<int>")
    def encoded(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(model.value)
        for part in parts:
            yield pd.Series([np.frombuffer(ids, "<i4") for ids in codec.encode(part)], dtype=object)

    return encoded(text)


def encode_documents(docs: DataFrame, model) -> DataFrame:
    """``(doc_id, n_tokens, token_ids)`` for every row of ``docs``; a null or empty text has no ids.

    Ids leave the worker a few documents at a time, so that a task never holds
    those of a whole record batch.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, SOME):
                ids = list(codec.encode(batch.column(1).slice(at, SOME).to_pylist()))
                sizes = np.array([len(i) // 4 for i in ids], np.int64)
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, SOME), pa.array(sizes), lists], ["doc_id", "n_tokens", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, n_tokens long, token_ids array<int>")


def round_trip(text: Column, model) -> Column:
    """Encode and decode a text column: number of ids, and SHA-256 of the ids and of the decoded bytes."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(model.value)
        for part in parts:
            ids = list(codec.encode(part))
            yield pd.DataFrame(
                {
                    "n_tokens": pd.Series([len(i) // 4 for i in ids], dtype="int64"),
                    "ids_sha256": pd.Series([hashlib.sha256(i).hexdigest() for i in ids], dtype=object),
                    "decoded_sha256": pd.Series([hashlib.sha256(codec.decode(i)).hexdigest() for i in ids], dtype=object),
                }
            )

    return digests(text)
