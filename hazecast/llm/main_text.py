"""Main text of web pages by a maximum-scoring run of words and tags.

Words score plus, tags minus, and one scan finds the run with the highest sum. What
a tag costs is learned from pages that mark their article themselves: tags found
next to text outside it cost much, tags within it next to nothing. Menus, adverts,
forms and the like are recognised by element and class and yield no text, unless
they surround nearly all of the page's words.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.shared import sampled

# Possessive parts and the quotes that stand alone keep the time for any page linear in its length.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|(?P<cut>\Z))|<!\[CDATA\[.*?(?:\]\]>|(?P<cut_data>\Z))"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|(?P<cut_raw>\Z))"
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<names>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[/!?][^>]*+>|(?P<text>[^<]++|<)""",
    re.IGNORECASE | re.DOTALL,
)
_UNENDED = re.compile(r"<!--|<!\[CDATA\[")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that flow within a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content, which are never closed.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
ASIDE = frozenset("head nav footer aside form button select dialog menu".split())
#: Words in class, id or role names of elements that never hold article text.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies disqus "
    "footer gdpr masthead menu menubar nav navbar navigation newsletter notice pagination popup promo promoted related replies respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words in the names of elements that hold the article itself, next to words like those above ("post comments-open").
BODY_NAMES = frozenset("article body container content entry main page post story text wrapper".split())
#: Elements tracked to know what text lies in; the rest may be left open.
_NESTED = ASIDE | frozenset("html body article main section header div ul ol dl table figure blockquote details fieldset p h1 h2 h3 h4 h5 h6 li span".split())

Token = tuple[str, str, bool, bool]


@dataclass
class _Part:
    """A stretch of the page within one element that may be a menu or the like; the first is the page itself."""

    outer: _Part | None = None
    #: How many times the words around it, and how many more, its own must exceed to be the article after all; None: never.
    needs: tuple[int, int] | None = (0, -1)
    words: int = 0
    shown: bool = True


def _settle(parts: list[_Part]) -> None:
    """Decide which parts hold article text.

    A part that only looks like a menu or an advert by a name, or a form, can surround the whole article. It
    then holds nearly all words of the page, those of parts that surround it included.
    """
    inside = {id(part): part.words for part in parts}
    around = {id(parts[0]): 0}
    for part in parts[1:]:
        around[id(part)] = around[id(part.outer)] + part.outer.words
    for part in reversed(parts[1:]):
        own = inside[id(part)]
        part.shown = part.needs is not None and own > part.needs[0] * around[id(part)] + part.needs[1]
        if part.shown:
            inside[id(part.outer)] += own
    for part in parts[1:]:
        part.shown = part.shown and part.outer.shown


def _needs(name: str, names: str, article: bool) -> tuple[int, int] | None | bool:
    """What an element must hold to be part of the article: False if nothing speaks against it, None if it never is."""
    if name in ("html", "body", "article", "main"):
        return False
    if name in ASIDE and name != "form" or (name == "header" and not article):
        return None
    said = {p.lower() for m in _NAMES.finditer(names) for p in _NAME_PARTS.findall(m[1] or m[2] or m[3] or "")}
    if name != "form" and not said & ASIDE_NAMES:
        return False
    return (1, 0) if said & BODY_NAMES else (10, 25)


def tokens(page: str) -> list[Token]:
    """Texts and tags of a page outside menus and the like: (tag or "", text, within an article, closing)."""
    part = _Part()
    parts, found_tokens = [part], []
    open_tags: list[tuple[str, _Part]] = []
    is_open: Counter = Counter()
    # No tag ends behind the last ">", so what follows is text, unless a comment or the like is still open there.
    end = page.rfind(">") + 1
    unended = False

    def leave() -> str:
        nonlocal part
        last, part = open_tags.pop()
        is_open[last] -= 1
        return last

    def add_text(text: str) -> None:
        part.words += len(text.split())
        found_tokens.append((part, ("", text, is_open["article"] > 0, False)))

    for found in _TOKEN.finditer(page, 0, end):
        unended = found["cut"] is not None or found["cut_data"] is not None or found["cut_raw"] is not None
        if found["text"]:
            add_text(found["text"])
        if not found["tag"]:
            continue
        name, close, names = found["tag"].lower(), bool(found["close"]), found["names"]
        if close:
            while is_open[name] and leave() != name:
                pass
        elif name in _NESTED and not names.endswith("/"):
            if name == "p" and open_tags and open_tags[-1][0] == "p":
                leave()
            needs = _needs(name, names, is_open["article"] > 0)
            open_tags.append((name, part))
            is_open[name] += 1
            if needs is not False:
                part = _Part(part, needs)
                parts.append(part)
        found_tokens.append((part, (name, "", is_open["article"] > 0 and name != "article", close)))
    if not unended and end < len(page):
        add_text(_UNENDED.split(page[end:], maxsplit=1)[0])
    _settle(parts)
    return [token for part, token in found_tokens if part.shown]


def extract(page: str | None, cost: dict[str, float], usual: float = 1.0) -> str:
    """The text of the best run of ``page``: character references decoded, white space single, blocks joined by a blank.

    ``cost`` is what a tag takes from the sum, ``usual`` what an unknown one takes. Of equal runs the first counts. A null or
    empty page, or one without text, gives an empty string.
    """
    parts, best, total, begin, span = [], 0.0, 0.0, 0, (0, 0)
    for name, text, _, _ in tokens(page or ""):
        if name:
            total -= cost.get(name, usual)
            parts.append("" if name in INLINE else " ")
        else:
            text = html.unescape(text)
            total += len(text.split())
            parts.append(text)
        if total <= 0:
            total, begin = 0.0, len(parts)
        elif total > best:
            best, span = total, (begin, len(parts))
    return " ".join("".join(parts[slice(*span)]).split())


def learn_costs(pages: DataFrame, rows: int = 5_000, steep: float = 3.0) -> dict[str, float]:
    """Costs of tags, from at most ``rows`` of the ``pages`` (page_id, html) that mark one article.

    A tag costs ``steep`` times the logarithm of how much oftener it stands outside the
    articles than inside, and a hundredth at least. No such pages give no costs.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                inside.update((name, within) for name, _, within, _ in tokens(page) if name)
        yield pd.DataFrame([(*k, n) for k, n in inside.items()], columns=["tag", "within", "n"])

    marked = pages.where(F.regexp_count("html", F.lit(r"(?i)<article\b")) == 1).select("page_id", "html")
    marked = sampled(marked, "page_id", rows)
    marked = marked.repartition(marked.sparkSession.sparkContext.defaultParallelism)
    counts = marked.mapInPandas(count, "tag string, within boolean, n long").groupBy("tag").agg(
        F.sum(F.when(F.col("within"), F.col("n")).otherwise(0)).alias("inside"), F.sum(F.when(F.col("within"), 0).otherwise(F.col("n"))).alias("outside")
    )
    top = counts.orderBy(F.desc(F.col("inside") + F.col("outside")), "tag").limit(500).collect()
    return {r["tag"]: max(0.01, steep * float(np.log((r["outside"] + 1) / (r["inside"] + 1)))) for r in top}


def main_texts(pages: DataFrame, cost: dict[str, float]) -> DataFrame:
    """``pages`` with a column text, the main text of ``html``, in place of one of that name. No rows give no rows."""

    @F.pandas_udf("string")
    def main(page: pd.Series) -> pd.Series:
        return pd.Series([extract(p, cost) for p in page], dtype=object)

    return pages.withColumn("text", main("html"))
