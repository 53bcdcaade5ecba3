"""Main text of web pages, by deducing each host's page template.

Pages of one host are filled-in copies of a template. Tokens (elements with their
path, and blocks of text) whose occurrence vectors over the host's differing pages are
equal form a class; large classes that occur in most pages are valid. An element occurs
wherever its content does, so they nest by their paths into the template. What is left
are the slots, each named by the innermost template element around it. The article is
in those with the most text that lie in no menu, header, footer, sidebar, notice,
advert, form or comment; an <article> or <main> is a hint to them.

A vector as long as the host's pages is never built: per token, the sum of a random
number for each page it occurs in stands for it, so a host with a third of all
pages is summed up in parts like any other.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import prepare_batches, staged

VALID_SHARE = 0.5  # of a host's differing pages, and two at least, hold a template's class
VALID_SIZE = 3  # elements and words of a class; a single repeated value, as in a table, is no template
VERSION_SHARE = 0.1  # of a slot's text; pages that differ in less are versions of each other

# Markup: comments, elements whose content is no markup, and tags. A tag may be cut off by the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|</?[a-zA-Z][^>]*(?:>|\Z)""", re.S | re.I)
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A new block of these ends an open paragraph or item of the same kind.
CLOSES = {"p": ("p",), "li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
OUTSIDE = set("head title nav header footer aside button dialog label legend menu".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6 dt th caption".split())
# Whole names of classes, ids and roles: "site-header" and "comments-area" stand for what they say, "no-sidebar" and "tag-search" do not.
OUTSIDE_ROLE = re.compile(
    r"(?:(?:site|main|global|top)[_-]?(?:header|footer|nav\w*|menu)|(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|header|footer|sidebar|related|recommended|"
    r"share|sharing|social|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|search|comments?|respond|replies|disqus|pagination|pager|widget|contentinfo|complementary)"
    r"(?:[_-](?:area|banner|bar|box|buttons|form|icons|items|links|list|menu|notice|posts|articles|widget))?)", re.I)
WRAPPERS = {"html", "body", "main", "article"}
NUMBER = re.compile(r"\d+")
ROOT = 0  # the token of a page as a whole


def token(around: int, content: str) -> int:
    """A template token: an element or a text, by the token of the element around it."""
    return xxhash.xxh3_64_intdigest(f"{around}{content}".encode()) - (1 << 63)


class Element:
    """An open or closed element of a page, and what decides whether its text counts."""

    __slots__ = ("tag", "up", "key", "barred", "named", "article", "in_article", "mains", "articles", "size", "outside", "role")

    def __init__(self, tag: str, up: Element | None, role: str = ""):
        self.tag, self.up = tag, up
        nested = tag == "article" and up.in_article  # a comment, or a teaser in an article
        # Numbers in ids differ from page to page, and so do the classes of whole pages and articles.
        self.key = token(up.key, f"/{tag}.{'' if tag in WRAPPERS else NUMBER.sub('0', role)}") if up else ROOT
        self.article = up.article if up else None  # the outermost one
        self.in_article = tag == "article" or bool(up and up.in_article)
        self.barred = bool(up and up.barred) or tag in OUTSIDE and not (self.article and tag == "header")
        self.role = role
        self.named = tag == "form" or (nested or tag not in WRAPPERS) and any(map(OUTSIDE_ROLE.fullmatch, role.split()))
        if tag in ("main", "article") and not self.article:
            self.article = self
        self.mains = self.articles = self.size = 0
        self.outside = False
        if tag == "main" or tag == "article" and not nested:
            while up:
                up.mains += tag == "main"
                up.articles += tag == "article"
                up = up.up


class Block(NamedTuple):
    """A block of text and the element around it."""

    text: str
    element: Element

    def key(self) -> int:
        return token(self.element.key, f"\n{self.text}")


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page in page order, with white space collapsed, without those that some element excludes."""
    root = Element("", None)
    elements, open_, found_blocks, parts = [root], [root], [], []

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found_blocks.append(Block(text, open_[-1]))

    at = 0
    for found in MARKUP.finditer(page):
        parts.append(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close()
        if found[2]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), None)
            if depth is not None:
                del open_[depth:]
            continue
        while open_[-1].tag in CLOSES.get(tag, ()):
            open_.pop()
        if tag in VOID:
            continue
        open_.append(Element(tag, open_[-1], " ".join("".join(x) for x in ROLE.findall(found[4]))))
        elements.append(open_[-1])
    parts.append(page[at:])
    close()

    for block in found_blocks:
        if not block.element.barred:
            block.element.size += len(block.text)
    for element in reversed(elements[1:]):
        element.up.size += element.size
    for element in elements[1:]:
        # What holds the main part of the page is no part of the site around it, whatever its class.
        # Some servers wrap whole pages in a form.
        most = (element.tag == "form" or element.articles and element.articles == root.articles) and 2 * element.size > root.size
        holds_article = element.mains or most
        element.outside = element.up.outside or element.barred or element.named and not holds_article
    return [b for b in found_blocks if not b.element.outside]


def page_tokens(pages: DataFrame) -> DataFrame:
    """(host, token, page, n, size): how often each token occurs in each page of (host, html).

    ``page`` stands for the page's content, so copies have equal rows. An element counts
    as one in ``size``, a text by its words.
    """
    names = ["host", "token", "page", "n", "size"]

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                counts: Counter[int] = Counter()
                sizes: dict[int, int] = {}
                content, seen = xxhash.xxh3_64(), set()
                for block in blocks(page):
                    key, element = block.key(), block.element
                    content.update(key.to_bytes(8, "little", signed=True))
                    counts[key] += 1
                    sizes[key] = block.text.count(" ") + 1
                    while element and id(element) not in seen:
                        seen.add(id(element))
                        counts[element.key] += 1
                        sizes[element.key] = 1
                        element = element.up
                number = content.intdigest() - (1 << 63)
                rows += [(host, key, number, n, sizes[key]) for key, n in counts.items()]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.string()] + [pa.int64()] * 4)], names)

    return pages.mapInArrow(listed, "host string, token long, page long, n long, size long")


def templates(pages: DataFrame) -> DataFrame:
    """(host, template): the tokens of every host's valid classes, from (host, html).

    Pages with equal content count once. A template holds few tokens: each occurs in
    VALID_SHARE of the host's pages or more, so there are at most 1 / VALID_SHARE times
    as many as in an average page.
    """
    vectors = page_tokens(pages).distinct().groupBy("host", "token", "size").agg(
        F.count("*").alias("pages"), F.sum((F.xxhash64("page") % 2**40) * F.col("n")).alias("vector"))
    # Written first, as the number of a host's pages is that of their outermost element.
    shared = staged(vectors.where("pages > 1"), "template-tokens")
    hosts = shared.where(F.col("token") == ROOT).select("host", F.col("pages").alias("host_pages"))
    classes = (shared.join(hosts, "host").where(F.col("pages") >= VALID_SHARE * F.col("host_pages"))
               .groupBy("host", "vector", "pages").agg(F.collect_list("token").alias("tokens"), F.sum("size").alias("size")))
    return classes.where(F.col("size") >= VALID_SIZE).groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def slot(element: Element, template: set[int]) -> int:
    """The innermost template element around a block."""
    while element.up and element.key not in template:
        element = element.up
    return element.key


def part_of_text(found: list[Block], repeated: list[bool]) -> list[bool]:
    """Which of the repeated blocks belong to the text around them, as "Ingredients" does in every recipe.

    A heading does if text of the page's own follows it in the same element; any other block
    if it stands between such text and its element has no name of its own.
    """
    first: dict[int, int] = {}
    last: dict[int, int] = {}
    for i, (block, known) in enumerate(zip(found, repeated)):
        element = None if known else block.element
        while element:
            first.setdefault(id(element), i)
            last[id(element)] = i
            element = element.up

    def belongs(i: int, element: Element) -> bool:
        around = id(element.up or element)
        followed = last.get(around, -1) > i
        return followed and (element.tag in HEADINGS or not element.role and first[around] < i)

    return [known and belongs(i, block.element) for i, (block, known) in enumerate(zip(found, repeated))]


def main_text(page: str, template: set[int]) -> str:
    """The text of the page's slots that belong to the article, one block a line.

    A marked article is taken for it unless some slot outside holds more text; then
    several marked ones are teasers, and a single one is a part of the article.
    """
    found = blocks(page)
    repeated = [b.key() in template for b in found]
    kept = [(b, slot(b.element, template), known and not own) for b, known, own in zip(found, repeated, part_of_text(found, repeated))]
    own: Counter[int] = Counter()
    shared: Counter[int] = Counter()
    for block, place, known in kept:
        (shared if known else own)[place] += len(block.text)
    # Where the template would leave a little of a slot, or nothing of the page, the page is a version of others and the text its own.
    versions = {place for place, n in shared.items() if not own or 0 < own[place] < VERSION_SHARE * (n + own[place])}
    free = [(b, place) for b, place, known in kept if not known or place in versions]
    marked = [b for b, _ in free if b.element.article]
    outside: Counter[int] = Counter()
    for block, place in free:
        if not block.element.article:
            outside[place] += len(block.text)
    if marked and sum(len(b.text) for b in marked) >= max(outside.values(), default=0):
        return "\n".join(b.text for b in marked)
    teasers = len({id(b.element.article) for b in marked}) > 1
    return "\n".join(b.text for b, _ in free if not (teasers and b.element.article))


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    The host comes from the url; pages without one are taken as one host. A null or
    blank page has an empty text. Repeated rows are all returned; other columns are
    ignored; an empty table gives an empty result.
    """
    prepare_batches(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), host.alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    # Written first, so the join knows the templates' size and need not shuffle pages by host where they are small.
    found = staged(templates(rows.select("host", "html")), "templates")

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [main_text(page, set(template or ())) for page, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.string()), pa.array(map(len, out), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return rows.join(found, "host", "left").select("page_id", "url", "html", "template").mapInArrow(texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every crawled page, without the site around it."""
    return extracted(spark.read.parquet(f"{sf_dir.rstrip('/')}/pages.parquet"))
