"""The main text of web pages, by two passes of rules over text blocks.

The first pass looks at each block alone: how many of its words are stop words,
how long it is, how much of it is link text, and which elements hold it. Short
blocks can't be told that way. The second pass gives them the label of the
nearest decided block outside boilerplate elements.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about all an and are as at be been but by can do for from had has have he her his how i if in is it its more no not of
on or our she so that the their them there they this to up was we were what when which who will with would you your
aber als am auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat ich ihr
im ist mit nach nicht noch nur oder sein sich sie sind über um und uns von vor war wenn wie wir wird zu zum zur
au aux avec ce ces cette dans de du elle en est et eux il je la le les leur lui mais ne nous ou par pas plus pour qu que
qui sa se ses son sont sur tout un une vous y
al como con cuando del donde el ella entre era esta este fue hay las lo los más me mi muy o para pero por porque se si sin
sobre su sus también te tiene todo una uno ya
""".split())
LONG_CHARS, SHORT_CHARS = 200, 70
#: So many blocks in a row that are one short link each are a menu, even in an article.
MENU_BLOCKS, MENU_CHARS = 3, 30
STOP_SHARE_HIGH, STOP_SHARE_LOW, LINK_SHARE = 0.2, 0.1, 0.4

_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|[!?][^>]*+>)""")
_WORD = re.compile(r"[^\W\d_]+")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that never hold main text, and words that name such elements in class, id or role.
_BOILERPLATE = frozenset("nav header footer aside form menu button select dialog".split())
_BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"
    r"comments?|disqus|sidebar|widget|menu|nav\w*|breadcrumbs?|footer)(?:$|[\s_-])|"
    # Plain words as well, so these don't count as a further class of their own ("market share").
    r"(?:(?:^|[_-])(?:share|social|replies|respond|related)(?:$|[\s_-])|\s(?:share|social|replies|respond|related)[_-])", re.I)
_MAIN = frozenset(["article", "main"])
_CONTAINERS = _BOILERPLATE | _MAIN | frozenset("div section ul ol dl table body figure details".split())
_INLINE = frozenset("""a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark meter q s samp small span strong sub
sup time tt u var wbr img""".split())


class Block(NamedTuple):
    """A text, the characters of it that are link text, its main element (0: none), and if boilerplate holds it."""

    text: str
    linked: int
    main: int
    outside: bool


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without those that are empty."""
    page = _UNSEEN.sub(" ", page)
    found: list[Block] = []
    open_: list[tuple[str, int, bool]] = [("", 0, False)]
    parts: list[tuple[str, bool]] = []
    at = link = mains = 0

    def close() -> None:
        if text := " ".join(html.unescape("".join(x for x, _ in parts)).split()):
            linked = len(" ".join(html.unescape("".join(x for x, in_link in parts if in_link)).split()))
            found.append(Block(text, linked, *open_[-1][1:]))
        parts.clear()

    for tag in _TAG.finditer(page):
        parts.append((page[at:tag.start()], link > 0))
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "a":
            link = 0 if tag[1] else 1
        if not name or name in _INLINE:
            continue
        if name == "br":
            parts.append((" ", link > 0))
            continue
        close()
        link = 0
        if name not in _CONTAINERS:
            continue
        if tag[1]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
            del open_[depth or len(open_):]
        elif not tag[3].endswith("/"):
            _, main, outside = open_[-1]
            if name in _MAIN:
                mains += 1
                main = mains
            named = any(_BOILERPLATE_NAME.search((x or y or z).strip()) for x, y, z in _NAMES.findall(tag[3]))
            # The head of an article holds its title.
            boilerplate = name in _BOILERPLATE and not (name == "header" and main)
            unwanted = boilerplate or name not in _MAIN and name != "body" and named
            open_.append((name, main, outside or unwanted))
    parts.append((page[at:], link > 0))
    close()
    return found


def _stop_words(block: Block) -> tuple[int, int]:
    """How many words of a block are stop words, and how many words it has."""
    words = _WORD.findall(block.text.lower())
    return sum(w in STOP_WORDS for w in words), len(words)


def _is_long_text(block: Block) -> bool:
    return not block.outside and block.linked <= LINK_SHARE * len(block.text) and len(block.text) >= SHORT_CHARS


def _in_menu(found: list[Block]) -> list[bool]:
    """For each block, if it belongs to a run of short links."""
    out: list[bool] = []
    for short, run in groupby(found, lambda b: b.linked == len(b.text) <= MENU_CHARS):
        n = len(list(run))
        out += [short and n >= MENU_BLOCKS] * n
    return out


def _first_pass(found: list[Block]) -> list[bool | None]:
    """For each block: main text, boilerplate, or None if the block alone doesn't tell."""
    stops = [_stop_words(b) if _is_long_text(b) else (0, 0) for b in found]
    # In another language stop words say nothing, and long blocks with few links are text.
    known = sum(n for n, _ in stops) >= STOP_SHARE_LOW * sum(n for _, n in stops)
    out: list[bool | None] = []
    for block, (n, words), menu in zip(found, stops, _in_menu(found), strict=True):
        share = n / max(words, 1)
        if not _is_long_text(block):
            # Articles hold linked paragraphs and lists of sources.
            linked = menu or not block.main and block.linked > LINK_SHARE * len(block.text)
            out.append(False if block.outside or linked else None)
        elif share >= STOP_SHARE_HIGH or len(block.text) >= LONG_CHARS and share >= STOP_SHARE_LOW:
            out.append(True)
        elif block.main or share >= STOP_SHARE_LOW:
            out.append(None)
        else:
            out.append(not known)
    return out


def main_text(page: str) -> str:
    """The main text of a page, with an empty line between blocks; empty if it has none."""
    found = blocks(page)
    first = _first_pass(found)
    # Without a decided block around it, a block is main text in an article, or where the page has no article.
    no_main = not any(b.main for b in found)
    before, after = [], []
    for out, step in ((before, 1), (after, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for at, (block, label) in enumerate(list(zip(found, first, strict=True))[::step]):
            # An undecided block of an article only looks at the article. What boilerplate elements hold says nothing about others.
            seen = last.get(block.main)
            out.append((at - seen[0], seen[1]) if seen else (len(found), bool(block.main) or no_main))
            if label is not None and not block.outside:
                last[block.main] = at, label
    keep = []
    for block, label, (i, a), (j, b) in zip(found, first, before, after[::-1], strict=True):
        nearest = a or b if block.main or i == j else a if i < j else b
        keep.append(nearest if label is None else label)
    return "\n\n".join(b.text for b, k in zip(found, keep, strict=True) if k)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(x.as_py() or "") for x in batch["html"]], pa.string())
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``url``, the main ``text`` of its ``html`` and its length ``n_chars``.

    Null and empty pages have an empty text, as have pages of which every block
    is boilerplate. Rows are read one by one, so repeated rows and ids don't
    matter; further columns are ignored.
    """
    return (pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
