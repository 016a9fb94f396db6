"""Main text of web pages, by a style tree of each site.

Pages of one host share a template. Laid over each other, their elements
form a tree in which menus, notices and footers repeat, while the article
differs from page to page. An element's importance is the entropy of its
content and its layout over the site's different pages. Where it is low, the
contents that repeat go; one that only a single page has is never taken for
template, as an article can stand where other pages have a notice.
Elements that name themselves (``nav``, ``footer``, ``class="ad"``) go as well,
also on sites with too few pages to compare, unless they wrap the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.text import add_columns, free_name

LEAST_IMPORTANCE = 0.7
LEAST_PAGES = 30  # of a site that show an element, before its importance counts
LEAST_SHARE = 0.01  # of these pages that have the same content, before it goes
LAYOUT_WEIGHT = 0.1  # of the layout's entropy; the content's has the rest

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# Elements and names that say what they are: not the article.
OTHER_ELEMENTS = frozenset("nav footer aside form button dialog menu head".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot breadcrumb-nav comment-list comments-area cookie-banner cookie-consent cookie-notice "
    "main-menu main-nav nav-menu navigation-menu newsletter-signup page-footer related-articles related-posts share-buttons "
    "sidebar-left sidebar-right site-footer site-nav site-navigation social-links social-share widget-area".split())
ARTICLE = frozenset(("article", "main"))
UNCOUNTED = frozenset(("p", "li", "html", "body"))  # no parts of a template by themselves
NEVER_OTHER = ARTICLE | {"html", "body"}  # whatever their names


class _Element:
    __slots__ = ("parent", "path", "tag", "other", "inside", "layout", "begin", "size", "named")

    def __init__(self, parent: _Element | None, path: int, tag: str, other: bool, inside: bool, begin: int):
        self.parent, self.path, self.tag, self.other, self.inside = parent, path, tag, other, inside
        self.layout, self.begin, self.size = [], begin, 0
        self.named: dict[str, int] = {}  # how many children have each tag and names

    def branch(self) -> Iterator[_Element]:
        """The element and all around it."""
        element = self
        while element:
            yield element
            element = element.parent


def _digest(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text, seed) >> 1


class _Page:
    """A page's blocks of text, its articles, and each element's (path, layout, content) as digests.

    A path tells siblings apart by their order; a content's digest includes
    its path. Elements whose content is in ``noise`` are marked as other.
    """

    def __init__(self, html: str, noise: frozenset[int] = frozenset()):
        self.blocks: list[tuple[_Element, str]] = []
        self.articles: list[_Element] = []
        self.elements: list[tuple[int, int, int]] = []
        self.digest = _digest("".join(self._read(html, noise)))

    def _read(self, html: str, noise: frozenset[int]) -> list[str]:
        """Fill the lists; returns all text."""
        seen: list[str] = []
        line: list[str] = []
        stack = [_Element(None, 0, "", False, False, 0)]

        def end_block() -> None:
            if line:
                self.blocks.append((stack[-1], "".join(line)))
                line.clear()

        def close() -> None:
            element = stack.pop()
            if element.tag in UNCOUNTED:
                return
            text = "".join(seen[element.begin:])
            content = _digest(text, element.path)
            self.elements.append((element.path, _digest(" ".join(element.layout)), content))
            if content in noise and not element.inside:
                element.other = True
            if element.tag in ARTICLE:
                element.size = len(text)
                self.articles.append(element)

        at = 0
        for token in TOKEN.finditer(html):
            if token.start() > at:
                seen.append(piece := html[at:token.start()])
                line.append(piece)
            at = token.end()
            if (tag := token[3]) is None:
                continue
            tag = tag.lower()
            if tag in INLINE:
                continue
            if tag == "br":
                line.append(" ")
                continue
            end_block()
            if tag in VOID:
                continue
            if token[2]:
                if any(e.tag == tag for e in stack):
                    while stack[-1].tag != tag:
                        close()
                    close()
                continue
            if stack[-1].tag == "p" or tag == stack[-1].tag == "li":  # these end where the next block begins
                close()
            parent = stack[-1]
            names = " ".join(n.strip("\"'").lower() for n in NAMES.findall(token[4]))
            named = f"{tag} {names}"
            parent.named[named] = nth = parent.named.get(named, 0) + 1
            parent.layout.append(tag)
            inside = parent.inside or tag in ARTICLE
            other = tag not in NEVER_OTHER and (tag in OTHER_ELEMENTS or tag == "header" and not inside
                                                or not OTHER_NAMES.isdisjoint(names.split()))
            stack.append(_Element(parent, _digest(f"{named} {nth}", parent.path), tag, other, inside, len(seen)))
        if not html.startswith("<", at):
            seen.append(html[at:])
            line.append(html[at:])
        end_block()
        while len(stack) > 1:
            close()
        return seen

    def text(self) -> str:
        """The text of the blocks outside other branches.

        If the longest article lies in such a branch and has more text than all
        the rest, what is around it is a wrapper and stays.
        """
        def texts() -> list[str]:
            other: dict[_Element, bool] = {}
            for element, _ in self.blocks:
                if element not in other:
                    other[element] = any(e.other for e in element.branch())
            cleaned = (" ".join(unescape(text).split()) for element, text in self.blocks if not other[element])
            return [text for text in cleaned if text]

        kept = texts()
        longest = max(self.articles, key=lambda e: e.size, default=None)
        if longest and any(e.other for e in longest.branch()) and longest.size > sum(map(len, kept)):
            for element in longest.branch():
                element.other = False
            kept = texts()
        return "\n".join(kept)


def site_noise(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """What repeats in the branches of low importance of each site: (host, noise), noise being contents' digests.

    Pages of a site with the same text count once.
    """
    names = ("path", "layout", "content", "page")

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, rows = [], []
            for host, text in zip(batch.column("host").to_pylist(), batch.column(html).to_pylist()):
                page = _Page(text or "")
                hosts += [host] * len(page.elements)
                rows += [(*element, page.digest) for element in page.elements]
            columns = np.array(rows, np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), *map(pa.array, columns)], ["host", *names])

    shown = pages.select(_host(url).alias("host"), html).mapInArrow(
        elements, "host string, " + ", ".join(f"{name} long" for name in names)).distinct()
    each = shown.selectExpr("host", "path", "stack(2, 'layout', layout, 'content', content) AS (side, value)")
    counted = each.groupBy("host", "path", "side", "value").agg(F.count("*").alias("n"))
    # Entropy from the counts: ln N - sum(n ln n) / N, over its largest value, ln N.
    spread = counted.groupBy("host", "path", "side").agg(
        F.sum("n").alias("pages"), F.sum(F.expr("n * ln(n)")).alias("s"),
        F.collect_list(F.expr("CASE WHEN side = 'content' AND n > 1 THEN struct(n, value) END")).alias("repeats"))
    spread = spread.where(F.col("pages") >= LEAST_PAGES).withColumn("entropy", F.expr("1 - s / pages / ln(pages)"))
    weight = F.when(F.col("side") == "layout", LAYOUT_WEIGHT).otherwise(1 - LAYOUT_WEIGHT)
    often = F.expr(f"transform(filter(repeats, x -> x.n >= {LEAST_SHARE} * pages), x -> x.value)")
    return (spread.groupBy("host", "path").agg(F.sum(F.col("entropy") * weight).alias("importance"),
                                               F.flatten(F.collect_list(often)).alias("noise"))
            .where(F.col("importance") < LEAST_IMPORTANCE)
            .groupBy("host").agg(F.flatten(F.collect_list("noise")).alias("noise")))


def _host(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text``, the article of each page, and ``n_chars``, its length.

    Blocks are joined by line breaks. Null and empty pages have an empty
    text; pages without a host form one site. Repeated rows count once in
    their site's tree and read alike. Other columns pass through; those
    named like a new one are replaced.
    """
    host, contents = free_name(pages, "host"), free_name(pages, "noise")
    pages = pages.withColumn(host, _host(url))
    noise = site_noise(pages, url, html).toDF(host, contents)

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [_Page(page or "", frozenset(noise or ())).text()
                 for page, noise in zip(batch.column(html).to_pylist(), batch.column(contents).to_pylist())]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    joined = pages.join(noise, host, "left")
    return add_columns(joined, "text string, n_chars long", columns).drop(host, contents)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every captured page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", "n_chars")
