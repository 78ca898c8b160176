"""Main text of web pages from flat text blocks and a small decision tree.

A page becomes a flat list of text blocks.  Each is described by its number of
words and link density, those of its neighbours, and the kind of page part it
stands in; a decision tree trained on a few labelled pages keeps or drops it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlake.llm.labelled_pages import PAGES
from merchantlake.llm.staging import in_small_batches

# Elements whose content is no text of the page.
_HIDDEN = "script|style|title|noscript|template|textarea|select|iframe|svg|object"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
_SPACES = frozenset(("br", "td", "th"))
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_PARTS = frozenset("nav header footer aside form button dialog menu fieldset".split())
_MAIN = frozenset(("article", "main"))
# Words in a class or id that tell a part beside the main text.
_BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert(?:s|isement|ising)?|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|notices?|"
    r"popup|modal|newsletter|subscribe|side-?bar|menu|nav(?:bar|igation)?|breadcrumbs?|footer|header|masthead|"
    r"comments?|replies|respond|disqus|share|social|related|recommended|widget|toolbar|login|signup)(?:$|[\s_-])", re.I)
# Readers' comments can be longer than the text they are about, and each may be an article.
_COMMENTS = re.compile(r"(?:^|[\s\"'=_-])(?:comments?|replies|respond|disqus)(?:$|[\s\"'_-])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


class Block:
    __slots__ = ("text", "words", "link_words", "beside", "inside", "main")

    def __init__(self, text: str, link_words: int, beside: bool, inside: bool, main: bool):
        self.text, self.words = text, text.count(" ") + 1
        self.link_words, self.beside, self.inside, self.main = link_words, beside, inside, main


def _beside(name: str, attributes: str, within_main: bool) -> bool:
    if name in _PARTS:
        return not (name == "header" and within_main)
    if not attributes or name in ("html", "body"):
        return False
    return any(_BESIDE.search(next(filter(None, m.groups()), "")) for m in _NAMES.finditer(attributes))


class _Part:
    """An element marked as beside the main text, and what it holds."""

    __slots__ = ("blocks", "end", "can_wrap", "comments", "holds")

    def __init__(self, name: str, attributes: str, blocks: int):
        self.blocks, self.end = blocks, None
        self.can_wrap = name in ("form", "fieldset") or name not in _PARTS
        self.comments = bool(_COMMENTS.search(attributes))
        self.holds = {name}


def _mark_beside(blocks: list[Block], parts: list[_Part]) -> None:
    """Mark the blocks in ``parts``, except by parts that are wrapped around the main text.

    A name such as "has-sidebar" or a form can enclose a whole page.  Such a
    part holds the main element, an article and more words than stand free
    outside, or most words of a page whose text is in no article.
    """
    marks = [0] * len(blocks)
    for part in parts:
        for number in range(part.blocks, part.end):
            marks[number] += 1
    plain = [max(0, b.words - b.link_words) for b in blocks]
    free = sum(words for words, mark in zip(plain, marks) if not mark)
    in_article = any(b.inside and not mark for b, mark in zip(blocks, marks))
    for part in parts:  # outer ones first
        if not part.can_wrap or (part.comments and not part.holds & {"main", "h1"}):
            continue
        own = sum(plain[part.blocks:part.end])
        if "main" in part.holds or not in_article and (
                own > free if "article" in part.holds else part.end - part.blocks > 1 and 2 * own > sum(plain)):
            for number in range(part.blocks, part.end):
                marks[number] -= 1
                if not marks[number]:
                    free += plain[number]
                    in_article = in_article or blocks[number].inside
    for block, mark in zip(blocks, marks):
        block.beside = mark > 0


def text_blocks(page: str) -> list[Block]:
    """The page's blocks in order; white space inside a block is one space, and empty blocks are left out."""
    blocks: list[Block] = []
    parts: list[str] = []
    link_words, link_from, main = 0, None, False
    open_parts: list[tuple[str, _Part | None, bool]] = []  # element, its mark, inside an article
    marked: list[_Part] = []
    # Paragraphs and list items may stay open, so their marks last until the next one.
    loose = {"p": "", "li": ""}

    def close() -> None:
        nonlocal parts, link_words, main
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if link_from is not None:
            link_words += len("".join(parts[link_from:]).split())
        if text:
            blocks.append(Block(text, link_words, False, bool(open_parts) and open_parts[-1][2], main))
            if any(loose.values()):
                marked.append(_Part("p", "".join(loose.values()), len(blocks) - 1))
                marked[-1].end = len(blocks)
        parts, link_words, main = [], 0, False

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at:found.start()])
        at = found.end()
        if not found[3]:
            continue
        closing, name, attributes = found[2], found[3].lower(), found[4]
        if name == "a":
            if link_from is not None:
                link_words += len("".join(parts[link_from:]).split())
            link_from = None if closing else len(parts)
        elif name in _SPACES:
            parts.append(" ")
        elif name not in _INLINE:
            close()
            link_from = None if link_from is None else 0
            main = "data-main" in attributes
            loose["p"] = ""
            if name in ("ul", "ol", "li"):
                loose["li"] = ""
            if name in loose:
                loose[name] = attributes if not closing and _beside(name, attributes, False) else ""
            elif closing:
                for depth in range(len(open_parts) - 1, -1, -1):
                    if open_parts[depth][0] == name:
                        for _, part, _ in open_parts[depth:]:
                            if part:
                                part.end = len(blocks)
                        del open_parts[depth:]
                        break
            elif name not in _EMPTY:
                inside = bool(open_parts) and open_parts[-1][2]
                if name in _MAIN or name == "h1":
                    for _, part, _ in open_parts:
                        if part:
                            part.holds.add(name)
                part = _Part(name, attributes, len(blocks)) if _beside(name, attributes, inside) else None
                if part:
                    marked.append(part)
                open_parts.append((name, part, inside or name in _MAIN))
    parts.append(page[at:])
    close()
    for part in marked:
        part.end = len(blocks) if part.end is None else part.end
    _mark_beside(blocks, marked)
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Words and link density of each block and its neighbours, and the page part it stands in.

    What lies beyond the page is unknown; the first and last block stand in for it.
    """
    if not blocks:
        return np.zeros((0, 9))
    words = np.array([b.words for b in (blocks[0], *blocks, blocks[-1])], dtype=float)
    links = np.array([min(1.0, b.link_words / b.words) for b in (blocks[0], *blocks, blocks[-1])])
    has_article = any(b.inside and not b.beside for b in blocks)
    parts = np.array([(has_article, b.inside, b.beside) for b in blocks], dtype=float)
    return np.column_stack([words[1:-1], links[1:-1], words[:-2], links[:-2], words[2:], links[2:], parts])


def grow_tree(rows: np.ndarray, main: np.ndarray, depth: int = 5):
    """A decision tree by Gini impurity: the share of main text, or (column, limit, tree up to it, tree above)."""
    if depth == 0 or main.min() == main.max():
        return float(main.mean())
    best = None
    for column in range(rows.shape[1] - 1, -1, -1):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            left = rows[:, column] <= limit
            impurity = sum(len(side) * side.mean() * (1 - side.mean()) for side in (main[left], main[~left]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, column, float(limit), left)
    if best is None:
        return float(main.mean())
    _, column, limit, left = best
    return column, limit, grow_tree(rows[left], main[left], depth - 1), grow_tree(rows[~left], main[~left], depth - 1)


def train_tree(pages: Iterable[str] = PAGES):
    """Tree from pages in which the attribute ``data-main`` marks the blocks of the main text."""
    labelled = [text_blocks(page) for page in pages]
    return grow_tree(np.concatenate([block_features(b) for b in labelled]),
                     np.array([b.main for blocks in labelled for b in blocks], dtype=float))


def _is_main(tree, row: list[float]) -> bool:
    while isinstance(tree, tuple):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree >= 0.5


def main_text(page: str | None, tree) -> str:
    """The blocks that the tree keeps, one a line."""
    blocks = text_blocks(page) if page else []
    if not blocks:
        return ""
    return "\n".join(b.text for b, row in zip(blocks, block_features(blocks).tolist()) if _is_main(tree, row))


def extract_main_text(pages: DataFrame, tree=None) -> DataFrame:
    """``pages(html, ...)`` with the column ``text`` in place of ``html``, row by row.

    A null or empty page, or one without main text, gives the empty text.
    Repeated rows are kept.
    """
    tree = train_tree() if tree is None else tree

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([main_text(page, tree) for page in html], dtype=object)

    others = [c for c in pages.columns if c not in ("html", "text")]
    return in_small_batches(pages).select(*others, extracted("html").alias("text"))
