"""Suffix arrays of a shard in numpy.

Suffixes are sorted by Larsson-Sadakane refinement: after a first sort by a
short prefix, only groups of suffixes that are still equal are sorted again,
by the ranks of the suffixes behind their known prefix, which doubles the
sorted length each time.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray, depth: int, known: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of (at least) their first ``depth`` symbols, and their ranks by position.

    Suffixes that are equal that far share a rank and stay in text order. The
    end of the array sorts before any symbol; symbols are non-negative. If each
    number stands for several symbols from its place on, ``known`` says how many.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(symbols, kind="stable")
    sorted_symbols = symbols[order]
    heads = np.concatenate([[True], sorted_symbols[1:] != sorted_symbols[:-1]])
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    while known < depth:
        open_ = np.flatnonzero(~(heads & np.append(heads[1:], True)))  # places in groups of more than one
        if not len(open_):
            break
        at = order[open_]
        behind = rank[np.minimum(at + known, n)] + 1
        key = rank[at] * (n + 1) + behind
        by = np.argsort(key, kind="stable")
        order[open_], key = at[by], key[by]
        heads[open_] = np.concatenate([[True], key[1:] != key[:-1]])
        firsts = np.maximum.accumulate(np.where(heads[open_], open_, 0))
        rank[order[open_]] = firsts
        known *= 2
    return order, rank[:n]


def common_prefixes(symbols: np.ndarray, order: np.ndarray, depth: int, packed: np.ndarray | None = None, known: int = 1) -> np.ndarray:
    """Length of the prefix that each sorted suffix shares with the one before it, up to ``depth``.

    By Kasai's observation, a suffix whose neighbour is the successor of its
    predecessor's neighbour shares one symbol less than its predecessor.
    Only the other suffixes are compared, all at once; the rest is filled in.
    If each number in ``packed`` stands for ``known`` symbols from its place on,
    they are compared in such steps first.
    """
    n = len(order)
    if not n:
        return np.zeros(0, np.int64)
    before = np.full(n, -1, np.int64)  # by position: the suffix sorted just before
    before[order[1:]] = order[:-1]
    follows = np.concatenate([[False], (before[1:] == before[:-1] + 1) & (before[:-1] >= 0) & (symbols[before[:-1]] == symbols[:-1])])
    apart = np.flatnonzero(~follows)
    length = np.zeros(n, np.int64)
    for by, size in ((packed, known), (symbols, 1)) if packed is not None else ((symbols, 1),):
        live = apart[before[apart] >= 0]
        while len(live):
            i, j = live + length[live], before[live] + length[live]
            inside = np.maximum(i, j) <= n - size
            same = np.zeros(len(live), bool)
            same[inside] = by[i[inside]] == by[j[inside]]
            live = live[same]
            length[live] += size
    last = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return np.minimum(length[last] - (np.arange(n) - last), depth)[order]
