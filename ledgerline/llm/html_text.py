"""Extract the main text of web pages.

A page is flattened into text blocks. A decision tree tells the article's
blocks from menus, notices, adverts and the like by word counts, link
density, the same figures of the neighbouring blocks, and the part of the
page that a block stands in. The tree is trained on ``html_examples``.
"""

from __future__ import annotations

import html
import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.llm.frames import wrapped
from ledgerline.llm.html_examples import EXAMPLES

#: Comments, elements whose content is no text, and single tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|iframe|object|select|textarea|canvas|video|audio)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S,
)
#: Elements that run on within a block; all others start a new one.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements that are tracked as parts of a page; others are often left open.
_PARTS = frozenset("html head body div section nav header footer aside form article main ul ol dl table figure details dialog button".split())
_CHROME = frozenset("head nav header footer aside form dialog button menu".split())
#: Words in a class, id or role that mark a part as no article text.
_HINTS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer"
    " discussion footer header login menu modal nav navbar navigation newsletter notice pagination popup promo promotion recommended"
    " related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split()
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_chrome(tag: str, attributes: str, inside: list[tuple[str, int]]) -> bool:
    if tag in _CHROME and not (tag == "header" and any(t == "article" for t, _ in inside)):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    named = " ".join(x for found in _NAMED.findall(attributes) for x in found)
    return any(word.lower() in _HINTS for word in _WORD.findall(named))


def _places(kinds: list[int], above: list[int], rows: list[tuple[int, float, int]]) -> tuple[list[bool], list[bool]]:
    """Whether each part is outside the article, and whether it is in an article.

    A form or a part with a telling name can also be wrapped around the whole
    content. Its mark does not count if it holds the longest article, or most
    of the text of a page without one, unless more text is left elsewhere.
    """

    def inside(marks: list[bool]) -> list[bool]:
        for part in range(1, len(marks)):
            marks[part] = marks[part] or marks[above[part]]
        return marks

    outside, article = inside([kind == 1 for kind in kinds]), inside([kind == 2 for kind in kinds])
    words = [0] * len(kinds)
    for n, _, part in rows:
        words[part] += n
    left = sum(n for n, away in zip(words, outside) if not away)
    for part in range(len(kinds) - 1, 0, -1):
        words[above[part]] += words[part]
    longest = max((part for part, kind in enumerate(kinds) if kind == 2), key=lambda part: words[part], default=0)
    wrappers = set()
    if longest:
        part = above[longest]
        while part and words[longest] > left:
            wrappers.add(part)
            part = above[part]
    else:
        wrappers = {part for part, n in enumerate(words) if 2 * n > words[0]}
    return inside([kind == 1 and part not in wrappers for part, kind in enumerate(kinds)]), article


def blocks(page: str) -> tuple[list[str], np.ndarray]:
    """A page's non-empty text blocks and the features of each.

    Features: words, link density, both of the block before and after, and
    whether the block is in a part outside the article, and in an article.
    """
    texts: list[str] = []
    rows: list[tuple[int, float, int]] = []
    parts: list[tuple[str, int]] = []  # open parts and their numbers
    kinds, above = [0], [0]  # of each part: 1 outside the article, 2 an article, 0 neither; and the part around it
    pieces: list[str] = []
    linked: list[str] = []
    in_link, at = False, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            n = text.count(" ") + 1
            link = len(html.unescape(" ".join(linked)).split())
            texts.append(text)
            rows.append((n, min(1.0, link / n), parts[-1][1] if parts else 0))
        pieces.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            pieces.append(text)
            if in_link:
                linked.append(text)

    for found in _MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not found[2]
            elif tag == "br":
                pieces.append(" ")
            continue
        close()
        if tag not in _PARTS:
            continue
        if not found[2]:
            if not found[4].endswith("/"):
                kinds.append(1 if _is_chrome(tag, found[4], parts) else 2 if tag in ("article", "main") else 0)
                above.append(parts[-1][1] if parts else 0)
                parts.append((tag, len(kinds) - 1))
        elif any(t == tag for t, _ in parts):
            while parts.pop()[0] != tag:
                pass
    add(page[at:])
    close()
    outside, article = _places(kinds, above, rows)
    own = np.array([(n, link, outside[part], article[part]) for n, link, part in rows], "float64").reshape(-1, 4)
    edge = np.zeros((1, 2))
    before, after = np.vstack([edge, own[:-1, :2]])[: len(own)], np.vstack([own[1:, :2], edge])[: len(own)]
    return texts, np.hstack([own[:, :2], before, after, own[:, 2:]])


def _grow(x: np.ndarray, y: np.ndarray, depth: int) -> float | tuple:
    """A decision tree as nested (feature, threshold, low side, high side); leaves hold the share of main text."""
    if depth == 0 or y.min() == y.max():
        return float(y.mean())
    best = None
    for feature in reversed(range(x.shape[1])):  # the part of the page first, so that it wins ties
        values = np.unique(x[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] < threshold
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(threshold), low
    if best is None:
        return float(y.mean())
    _, feature, threshold, low = best
    return feature, threshold, _grow(x[low], y[low], depth - 1), _grow(x[~low], y[~low], depth - 1)


@cache
def main_text_tree(depth: int = 5) -> float | tuple:
    """The tree trained on the labelled example pages."""
    features = np.vstack([blocks(page)[1] for page, _ in EXAMPLES])
    labels = np.array([sign == "+" for _, signs in EXAMPLES for sign in signs], "float64")
    return _grow(features, labels, depth)


def _share(tree: float | tuple, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, threshold, low, high = tree
    return np.where(x[:, feature] < threshold, _share(low, x), _share(high, x))


def main_text(page: str | None) -> str:
    """The article's blocks, one a line; empty if there is none."""
    texts, features = blocks(page or "")
    keep = _share(main_text_tree(), features) >= 0.5
    return "\n".join(text for text, kept in zip(texts, keep) if kept)


@F.pandas_udf(StringType())
def extracted(pages: pd.Series) -> pd.Series:
    """Main text of a column of whole HTML pages; null counts as empty."""
    return pd.Series([main_text(page) for page in pages], dtype="object")


def extract_pages(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add each page's main ``text``; ``pages`` needs ``html``.

    Returns the struct ``row`` with the page's columns (or those in
    ``keep``) and ``text``. Each row is worked on alone, so repeated rows
    give repeated results; a null or empty page gives an empty text.
    """
    return wrapped(pages, keep, text=extracted("html"))
