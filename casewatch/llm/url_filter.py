"""Allow and block rules for URLs, looked up in Bloom filter cascades.

A rule is a host and the start of a path, such as ``example.org/en/``. It fits
its host and all subdomains. A URL can only fit rules that equal one of a few
keys cut from it, one per shape (labels of the host, length of the path) that
occurs among the rules. The longest key that is a rule decides.

Whether a key is a rule is asked of a cascade of Bloom filters. The first
encodes the rules; the second encodes the keys of the corpus that the first
takes for rules by mistake; the third the rules that the second takes for such
keys, and so on until no mistake is left. Since the mistakes are sought among
all keys of the corpus, the answers are exact for it. The first filter is made
so fine that about as many mistakes remain as there are rules: the cascade's
size follows the list and only the logarithm of the corpus. It is part of the
expression as a constant, and judging a URL needs no join.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.columns import unused
from casewatch.sources.workspace import stored


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _places(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


class Filter:
    """One Bloom filter: an array of 64-bit words, constant in the expressions that use it."""

    def __init__(self, keys: DataFrame, n: int, wrong: float, level: int):
        self.level = level
        self.bits = 64 * max(1, math.ceil(n * -math.log(wrong) / math.log(2) ** 2 / 64))
        self.hashes = max(1, round(-math.log2(wrong)))
        place = keys.select(F.explode(F.array(*_places(F.col("key"), level, self.bits, self.hashes))).alias("p"))
        bit = F.expr("shiftleft(1L, cast(p % 64 as int))")
        words = {r["w"]: r["b"] for r in place.groupBy(F.expr("p div 64").alias("w")).agg(F.bit_or(bit).alias("b")).collect()}
        self.words = "[" + ",".join(str(words.get(i, 0)) for i in range(self.bits // 64)) + "]"

    def has(self, key: Column) -> Column:
        words = F.from_json(F.lit(self.words), "array<bigint>")  # folded into one constant by the optimizer

        def is_set(p: Column) -> Column:
            word = F.get(words, F.floor(p / 64).cast("int"))
            return F.getbit(word, (p % 64).cast("int")) == 1

        return reduce(Column.__and__, map(is_set, _places(key, self.level, self.bits, self.hashes)))


def cascade(listed: DataFrame, universe: DataFrame, n_universe: int, folder: str) -> list[Filter]:
    """Filters that tell the ``key`` values of ``listed`` from all others in ``universe``.

    ``listed`` must have no repeated keys; ``universe`` may repeat them.
    """
    n = listed.count()
    levels: list[Filter] = []
    inside, outside = listed, universe
    while n:
        wrong = 0.5 if levels else min(0.5, n / (math.sqrt(2) * max(n_universe, 1)))
        level = Filter(inside, n, wrong, len(levels))
        mistaken = outside.where(level.has(F.col("key"))).distinct()
        if not levels:
            mistaken = mistaken.join(listed, "key", "left_anti")
        levels.append(level)
        inside, outside = stored(mistaken, folder, f"level-{len(levels)}"), inside
        n = inside.count()
    return levels


def is_listed(key: Column, levels: list[Filter]) -> Column:
    """True if the first filter without the key is one that encodes unlisted keys."""
    answer = F.lit(len(levels) % 2 == 1)
    for i, level in reversed(list(enumerate(levels))):
        answer = F.when(level.has(key), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def judge(pages: DataFrame, rules: DataFrame, folder: str, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns with these names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). The
    longest fitting rule wins. Where none fits, ``rule`` is null and the URL,
    being on no list, is allowed. Rules with a null part are ignored; of
    rules with one key, block wins.
    """
    keyed = rules.select(F.concat("host", "path").alias("key"), "host", "path", "verdict").dropna()
    keyed = keyed.groupBy("key", "host", "path").agg(F.max("verdict").alias("verdict"))
    keyed = stored(keyed, folder, "rules")
    shapes = keyed.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()

    host, path = host_and_path(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    keys = [
        F.when(
            (F.length("path") >= s["length"]) & (F.size(F.split("host", r"\.")) >= s["labels"]),
            F.concat(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["length"])),
        )
        for s in shapes
    ]
    if not keys:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    universe = parts.select(F.explode(F.array(*keys)).alias("key")).where("key is not null")
    n = universe.agg(F.approx_count_distinct("key")).first()[0]
    lists = {v: cascade(keyed.where(F.col("verdict") == v).select("key").distinct(), universe, n, f"{folder}/{v}") for v in ("allow", "block")}

    found = [
        F.when(is_listed(k, levels), F.struct(F.length(k).alias("length"), F.lit(verdict).alias("verdict"), k.alias("rule")))
        for k in keys
        for verdict, levels in lists.items()
    ]
    longest = F.array_max(F.array(*found))
    decided = unused(parts, "decided")
    return parts.withColumn(decided, longest).select(
        *[c for c in parts.columns if c not in ("rule", "verdict")],
        F.col(decided)["rule"].alias("rule"),
        F.coalesce(F.col(decided)["verdict"], F.lit("allow")).alias("verdict"),
    )
