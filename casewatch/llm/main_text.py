"""The main text of a web page by its article element or its line-block distribution.

Markup is stripped so that every block of the page becomes one line. Text that
its element marks as a menu, header, footer, sidebar, notice, advert, form or
reader comment has no length, and neither has text outside the article where
the page marks one. Over the lines runs a window that sums their lengths: the
sum surges where main text starts and dives to nothing where it ends, and all
lines between a surge and its dive are kept. An insertion in the text gives
several of these. Where the page marks an article, all text in it is kept.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3  # lines
LEAST = 40  # characters in the fullest window between a surge and its dive, on pages that mark no article

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>"""
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold main text.
APART = frozenset("aside button dialog fieldset footer form head menu nav search select".split())
#: Words in a class, id or role that mark such an element.
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer form masthead menu modal nav navbar navigation newsletter notice notices notification "
    "popup promo promotion related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_WORDS = frozenset("comment comments reply replies".split())


FIRM, LOOSE = 2, 1


def _apart(name: str, attributes: str, in_article: bool) -> int:
    """Whether an element holds no main text: surely (``FIRM``), or unless it turns out to wrap the article (``LOOSE``).

    Words in a class, id or role count for blocks wherever they stand, but not
    behind "with" and the like. Inside a sentence a whole name has to match.
    """
    if name == "form":
        return LOOSE
    if name in APART or name == "header" and not in_article:
        return FIRM
    if name in ("html", "body", "main") or not attributes:
        return 0
    words = set()
    for _, value in ATTRIBUTE.findall(attributes):
        for one in value.strip("\"'").split():
            if name not in BLOCKS:
                words.add(one.lower())
                continue
            parts = [p.lower() for p in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", one)]
            end = next((i for i, p in enumerate(parts) if p in ("has", "no", "with", "without")), len(parts))
            words.update(parts[:end] if parts[:1] != ["related"] or parts[1:2] != ["work"] else ())
    if not words.isdisjoint(COMMENT_WORDS):
        return FIRM
    return 0 if name == "article" or words.isdisjoint(APART_WORDS) else LOOSE


def lines(page: str) -> list[tuple[str, int, int]]:
    """Every block with text as (text, characters that may be main text, whether an article holds it).

    The last is 2 for a plain article, 1 for one inside a form or an element
    that is named like an insertion, and 0 outside.
    """
    found: list[tuple[str, int, int]] = []
    open_: list[tuple[str, int, int, bool]] = []  # name, apart, in an article, in a link
    parts: list[str] = []
    linked = 0

    def state() -> tuple[str, int, int, bool]:
        return open_[-1] if open_ else ("", 0, 0, False)

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            _, apart, article, _ = state()
            found.append((text, 0 if apart else len(text) if article else max(0, len(text) - linked), article))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            _, apart, _, link = state()
            inline_apart = apart and not block_apart()
            if inline_apart:
                return
            text = html.unescape(text)
            parts.append(text)
            linked += len(text) if link else 0

    def block_apart() -> int:
        return next((apart for name, apart, _, _ in reversed(open_) if name in BLOCKS), 0)

    at = 0
    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name in BLOCKS:
            end_line()
        if token[2]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == name:
                    if any(n in BLOCKS for n, *_ in open_[i:]):
                        end_line()
                    del open_[i:]
                    break
            continue
        if name in BLOCKS:  # a new block ends an open paragraph, a new item the one before
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == "p" or open_[i][0] == name == "li":
                    del open_[i:]
                    break
                if open_[i][0] in BLOCKS:
                    break
        if name not in VOID:
            _, apart, article, link = state()
            own = _apart(name, token[4], article > 0)
            if name in ("article", "main") and not article and own != FIRM:  # the article ends a wrapper's claim, but not a comment section's
                article = 1 if apart == LOOSE else 2
                apart = 0 if apart == LOOSE else apart
            open_.append((name, max(apart, own), article, link or name == "a"))
    add(page[at:])
    end_line()
    return found


def main_text(page: str | None) -> str:
    """The main text, one line per block; empty if there is none."""
    found = lines(page or "")
    marked = max((article for _, n, article in found if n), default=0)
    length = np.array([n if article == marked or not marked else 0 for _, n, article in found], np.int64)
    if not length.any():
        return ""
    sums = np.convolve(length, np.ones(WINDOW, np.int64))[WINDOW // 2 :][: len(length)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], sums > 0, [False]])))
    surges, dives = edges[::2], edges[1::2]
    main = np.maximum.reduceat(sums, surges) >= (1 if marked else min(LEAST, sums.max()))
    return "\n".join(found[i][0] for a, b in zip(surges[main], dives[main]) for i in range(a, b) if length[i])


def main_texts(page: Column) -> Column:
    """:func:`main_text` of a column of pages; a null page has an empty text."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extracted(page)
