"""Main text of web pages: what a site repeats is told from a page's own text, then checked against the markup.

The texts of one site are taken as one token stream, and its suffixes are brought together
by what they start with. Suffixes that start alike but stand on different pages are text
that the site repeats. Outside of articles every token starts a suffix; inside of them every
block does, as articles are kept or left out by whole blocks. Spark groups the suffixes, so
a site of any size is compared as a whole.

On a page that marks no article, the runs that are unique to the page are its text. Where
articles are marked, those made up of other pages' articles are teasers if a longer one has
text of its own; the others are kept whole, with all that they repeat.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm.frames import durable, map_batches, written
from lotwash.llm.word_hashes import run_hashes, word_hashes
from lotwash.operators.joins import bounded_broadcast

#: Elements that never hold article text.
CHROME = frozenset("head script style noscript template nav footer aside form button select textarea dialog menu svg iframe object".split())
#: Names of classes and ids by which pages mark what isn't article text.
CHROME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|menu|nav(?:bar|igation|links?)?|newsletter|notice|popup|promo\w*"
    r"|related|share|sidebar|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out, and the tags that then end them; a paragraph ends before any other block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}
IN_PARAGRAPH = INLINE | VOID - {"hr"} | frozenset("script style noscript template button select textarea svg iframe object".split())
WHITE = re.compile(r"[ \t\n\r\f\v ]+")
#: Tokens that must repeat in a row on another page.
RUN_TOKENS = 8
#: Stands for an article's number where text is in a main element, but in no article.
MAIN = 1


class _Blocks(HTMLParser):
    """Collects (text, article, chrome) for every block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []
        #: Open main and article elements, each by the number of the outermost article around it, or MAIN.
        self.article: list[int] = []
        self.articles = MAIN
        #: Open elements from the one that isn't article text inwards.
        self.chrome: list[str] = []

    def flush(self) -> None:
        text = WHITE.sub(" ", "".join(self.parts)).strip(" ")
        if text:
            self.blocks.append((text, self.article[-1] if self.article else 0, bool(self.chrome)))
        self.parts.clear()

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
        if tag in VOID:
            return
        while self.chrome and (tag in ENDED_BY.get(self.chrome[-1], ()) or self.chrome[-1] == "p" and tag not in IN_PARAGRAPH):
            self.chrome.pop()
        if self.chrome:
            self.chrome.append(tag)
        elif tag in CHROME or (tag == "header" and not self.article) or any(
                k in ("class", "id", "role") and v and CHROME_NAMES.search(v) for k, v in attrs) and tag not in ("html", "body", "article", "main"):
            self.flush()
            self.chrome.append(tag)
        elif tag in ("article", "main"):
            around = self.article[-1] if self.article else MAIN
            if tag == "article" and around == MAIN:
                self.articles += 1
                around = self.articles
            self.article.append(around)

    def handle_endtag(self, tag):
        if tag not in INLINE or tag in self.chrome[:1]:
            self.flush()
        if tag in self.chrome:
            while self.chrome.pop() != tag:
                pass
            return
        if self.chrome and tag not in INLINE and tag not in ("p", "br"):
            self.chrome.clear()  # an element around it ends, and so does all that was left open
        if tag in ("article", "main") and not self.chrome and self.article:
            self.article.pop()

    def handle_data(self, data):
        self.parts.append(data)


def blocks(html: str | None) -> list[tuple[str, int, bool]]:
    """The page's blocks in order: (text, number of its article or 0, chrome)."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def _parts(html: str | None) -> tuple[list[tuple[str, int]], list[tuple[str, bool]]]:
    """The page's article blocks with their article's number, and the blocks around them with whether they are chrome."""
    found = blocks(html)
    return [(text, article) for text, article, chrome in found if article and not chrome], [(text, chrome) for text, article, chrome in found if not article]


def _suffixes(batch: pa.RecordBatch) -> dict:
    """(start, page, key, at): every suffix by a hash of its site and of what it starts with.

    `at` is the token's or the article block's number. It is null where the page has an
    article and the suffix lies outside of it: such text only shows what others repeat.
    """
    starts, rows, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for row, (html, site) in enumerate(zip(batch.column("html").to_pylist(), batch.column("site").to_numpy().view(np.uint64))):
        inside, around = _parts(html)
        if around:
            runs = run_hashes(word_hashes(" ".join(text for text, _ in around).encode().split(b" ")), RUN_TOKENS)
            if inside:
                runs = np.unique(runs)
            starts.append(runs ^ site)
            places.append(np.full(len(runs), -1) if inside else np.arange(len(runs)))
            rows.append(np.full(len(runs), row))
        if inside:
            starts.append(np.frombuffer(b"".join(blake2b(text.encode(), digest_size=8).digest() for text, _ in inside), np.uint64) ^ ~site)
            places.append(np.arange(len(inside)))
            rows.append(np.full(len(inside), row))
    taken, places = pa.array(np.concatenate(rows)), np.concatenate(places)
    return {"start": np.concatenate(starts).view(np.int64), "page": batch.column("page").take(taken), "key": batch.column("key").take(taken),
            "at": pa.array(places, pa.int32(), mask=places < 0)}


def _own_articles(inside: list[tuple[str, int]], repeated: set[int]) -> str:
    """The page's articles without teasers: those that other pages hold, beside a longer one with text of its own."""
    sizes, own = Counter(), {MAIN}
    for at, (text, article) in enumerate(inside):
        sizes[article] += len(text)
        if at not in repeated:
            own.add(article)
    longest = max((sizes[article] for article in own - {MAIN}), default=0)
    return " ".join(text for text, article in inside if article in own or sizes[article] >= longest)


def _unique_runs(around: list[tuple[str, bool]], repeated: list[int]) -> str:
    """The tokens that no repeated suffix start covers, without those of menus and the like."""
    words = [text.split(" ") for text, _ in around]
    edges = np.zeros(sum(map(len, words)) + 1, np.int64)
    at = np.asarray(repeated, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + RUN_TOKENS, -1)
    gone = np.cumsum(edges[:-1]) > 0
    gone |= np.repeat(np.asarray([chrome for _, chrome in around], bool), [len(block) for block in words])
    return " ".join(word for word, out in zip((w for block in words for w in block), gone) if not out)


def _texts(batch: pa.RecordBatch) -> dict:
    """The main text of every page, from its blocks and the places of what its site repeats."""
    texts = []
    for html, places in zip(batch.column("html").to_pylist(), batch.column("places").to_pylist()):
        inside, around = _parts(html)
        texts.append(_own_articles(inside, set(places or [])) if inside else _unique_runs(around, places or []))
    return {"id": batch.column("id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())}


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(id, url, text): the main text of every page, blocks joined by one blank.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments are left out, wherever they stand. Null and empty pages, and pages without
    main text, give an empty text. Pages without a host count as one site. Repeated rows
    are read each; rows that share id and address are one page, so they don't make each
    other's text a repeat. What repeats inside a marked article stays; a whole article goes
    if all its blocks stand in articles of other pages and the page has a longer one with a
    block of its own. An empty table gives an empty result; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^(?:\w+:)?//([^/?#]*)", 1))
    page = [F.col(id_column).cast("bigint"), F.col(url_column)]
    rows = pages.select(page[0].alias("id"), page[1].alias("url"), F.col(html_column).alias("html"), F.xxhash64(host).alias("site"),
                        F.xxhash64(*page).alias("page"), F.xxhash64(*page, html_column).alias("key"))
    # Pages are read twice, which takes less room than keeping their blocks between the steps.
    suffixes = written(map_batches(rows.select("html", "site", "page", "key"), _suffixes, "start bigint, page bigint, key bigint, at int"))
    repeated = suffixes.groupBy("start").agg(F.min("page").alias("low"), F.max("page").alias("high")).where("low < high").select("start")
    places = durable(suffixes.where("at is not null").join(repeated, "start").groupBy("key").agg(F.collect_list("at").alias("places")))
    return map_batches(rows.select("id", "url", "html", "key").join(bounded_broadcast(places, places.count()), "key", "left"), _texts, "id bigint, url string, text string")
