"""The main text of web pages, by block rules in two passes.

A page is cut into blocks at its block elements.  Menus, adverts and hidden
parts are left out.  Of all other blocks, in articles or not, the first pass
decides by length, share of stop words and share of linked text.  What it leaves
open is main text in an article; elsewhere, the second pass gives it the label
of the nearest neighbour that was decided by its words.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.storage import table

LONG_WORDS, SHORT_WORDS = 25, 10
MAX_LINK_SHARE, MIN_STOP_SHARE = 0.33, 0.15
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his i if in into is it its not of on or she so that the
their them they this to was we were when which who will with you
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour
que qui sa se ses son sont sur un une vous
aber als am auch auf aus bei bin bis das dem den der des die ein eine einem einen einer er es für hat ich im ist mit
nach nicht noch oder sich sie sind so um und von vor war wie wir zu zum zur über
al como con del el ella era es esta este fue ha hay la las lo los más me mi muy no o para pero por se sin sobre su sus
también tiene una uno y ya
""".split())
#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|textarea|select|iframe|object|svg|canvas|title|button|head"
#: Elements that stay inside a block.
INLINE = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span
strike strong sub sup time tt u var wbr
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold main text, or something else.
MAIN = frozenset(["article", "main"])
OTHER = frozenset("nav footer aside form menu dialog".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words that name other content than the article.  A class, id or role counts if it consists of them alone.
_OTHER_WORD = (
    r"(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|notices?|alert|popup|modal|"
    r"newsletter|subscribe|signup|login|search|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|sidebar|side|aside|widget|"
    r"related|recommended|share|sharing|social|comments?|replies|footer|header|masthead|topbar|toolbar|complementary|contentinfo|dialog|hidden)"
)
OTHER_NAMES = re.compile(rf"(?<!\S){_OTHER_WORD}(?:[_-]+{_OTHER_WORD})*(?!\S)", re.I)
#: Names of lists whose entries are often articles of their own, after the page's article.
LIST_NAMES = re.compile(r"(?<!\S)(?:related|recommended|comments?|replies)(?!\S)", re.I)
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*"
_MARKUP = re.compile(
    rf"<!--.*?(?:--\s*>|\Z)|<(?P<hidden>{HIDDEN})\b{_ATTRIBUTES}>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>{_ATTRIBUTES})>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<>]*\Z", re.I | re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_WORD = re.compile(r"[^\W\d_]+")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)


@dataclass
class Block:
    """A block's text, how many of its characters are linked, and whether it is main text if an element says so."""

    text: str
    linked: int
    main: bool | None
    heading: bool = False


@dataclass(eq=False)
class _Element:
    """An open element: whether it is hidden, and the class, id and role that name it as other content."""

    name: str
    above: _Element | None
    hidden: bool = False
    names: str = ""
    main: bool | None = None

    def decide(self) -> None:
        """Sets ``main``: whether the content is main text, by name and attributes; else as above it."""
        above = self.above.main if self.above else None
        if above is False or self.hidden or self.names or self.name in OTHER or (self.name == "header" and above is None):
            self.main = False
        else:
            self.main = True if self.name in MAIN else above


def _element(name: str, attributes: str, above: _Element | None) -> _Element:
    """An element as its tag describes it.  The whole page and its main part are never other content."""
    if not attributes or name in ("html", "body", "main"):
        return _Element(name, above)
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    hidden = given.get("hidden", "until-found").lower() != "until-found" or given.get("aria-hidden", "").lower() == "true"
    names = " ".join(given[k] for k in ("class", "id", "role") if k in given)
    return _Element(name, above, hidden or bool(_NOT_SHOWN.search(given.get("style", ""))), names if OTHER_NAMES.search(names) else "")


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page, in page order; character references are decoded after the markup is gone."""
    found: list[tuple[str, int, _Element | None]] = []
    elements: list[_Element] = []
    open_: list[_Element] = []
    parts: list[str] = []
    linked = link = at = 0
    articles = False

    holder: _Element | None = None

    def flush() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            found.append((text, linked, holder))
        parts.clear()
        linked = 0

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            linked += link and m.start() - at
        at = m.end()
        if not m["name"]:
            if m["hidden"]:
                parts.append(" ")
            continue
        name = m["name"].lower()
        if name == "a":
            link = 0 if m["close"] else 1
        if name == "br":
            parts.append(" ")
        if name in INLINE:
            # A span is a block if it holds other content; those inside it are kept apart to find its end.
            inside = name == "span" and bool(open_) and open_[-1].name == "span"
            if not inside and not (name == "span" and m["rest"] and ((e := _element(name, m["rest"], None)).hidden or e.names)):
                continue
        flush()
        if m["close"]:
            if any(name == e.name for e in open_):
                while open_.pop().name != name:
                    pass
        elif name not in VOID and not m["rest"].endswith("/"):
            if name in ("p", "li") and open_ and open_[-1].name == name:
                open_.pop()  # a paragraph or item ends where the next begins
            if name in MAIN:
                # What holds an article is not other content, whatever its name; lists of further articles are.
                for e in open_:
                    if e.names and not (articles and LIST_NAMES.search(e.names)):
                        e.names = ""
                articles |= name == "article"
            open_.append(_element(name, m["rest"], open_[-1] if open_ else None))
            elements.append(open_[-1])
        holder = open_[-1] if open_ else None
        link = 0
    parts.append(page[at:])
    flush()
    for e in elements:
        e.decide()
    return [Block(text, n, e.main if e else None, bool(e) and e.name in HEADINGS) for text, n, e in found]


def _by_words(block: Block) -> bool | None:
    """First pass: main text, something else, or undecided."""
    if block.main is False:
        return False
    if block.linked > MAX_LINK_SHARE * len(block.text):
        return None if block.main and block.heading else False  # an article's title often links to itself
    tokens = block.text.lower().split()
    stops = sum(w in STOP_WORDS for w in _WORD.findall(block.text.lower())) / len(tokens)
    if len(tokens) >= LONG_WORDS:
        # In an article, few stop words may as well mean a table or another language.
        return True if stops >= MIN_STOP_SHARE else None if block.main else False
    return True if len(tokens) >= SHORT_WORDS and stops >= 2 * MIN_STOP_SHARE else None


def main_blocks(found: list[Block]) -> list[Block]:
    """The blocks that hold main text."""
    labels = [_by_words(b) for b in found]
    # Second pass: an article's undecided blocks are its text, others are like the nearest decided one outside
    # articles.  Menus and the like, known by their elements, say nothing of the blocks beside them: they count
    # only where no words decided.  Between two equally near neighbours, the one that is main text counts.
    outside = [i for i, label in enumerate(labels) if label is not None and not found[i].main]
    decided = [i for i in outside if found[i].main is None] or outside

    def nearest(i: int) -> bool | None:
        at = bisect(decided, i)
        return labels[min(decided[max(0, at - 1):at + 1], key=lambda d: (abs(d - i), not labels[d]))] if decided else None

    final = [label if label is not None else b.main or nearest(i) for i, (b, label) in enumerate(zip(found, labels))]
    return [b for b, label in zip(found, final) if label]


def main_text(page: str | None) -> str:
    """A page's main text: white space inside a block is one space, blocks are joined by an empty line.

    Null and empty pages, and pages without main text, give "".
    """
    return "\n\n".join(b.text for b in main_blocks(blocks(page))) if page else ""


def extracted_text(page: str) -> Column:
    """The main text of a column of HTML."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.coalesce(page, F.lit("")))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages`` and its length."""
    return table(spark, data_dir, "pages").select("page_id", "url", extracted_text("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )
