"""Main text of web pages by site style trees.

The pages of a host are merged into one tree: a node is the path of tags and classes that leads to
a piece of text, and counts what the pages show there. What differs from page to page is content;
what all repeat is part of the site.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retort.session import materialize
from retort.sources.tables import read_table

# Elements that never have an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that run inside a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements whose text is never part of an article.
APART = {"aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "iframe", "input", "menu", "nav", "noscript", "object",
         "option", "script", "select", "style", "svg", "template", "textarea", "title", "video"}
# Classes, ids and roles that mark menus, notices, adverts, comments and the like.
MARKS = {"ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
         "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
         "popup", "promo", "promotion", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
         "toolbar", "widget",
         "ad-banner", "ad-container", "ad-slot", "ad-unit", "ad-wrapper", "comment-form", "comment-list", "comments-area", "comments-section", "cookie-banner",
         "cookie-bar", "cookie-consent", "cookie-notice", "main-menu", "main-nav", "nav-bar", "nav-menu", "newsletter-signup", "related-articles",
         "related-posts", "search-form", "share-buttons", "site-footer", "site-nav", "site-navigation", "social-links", "social-share"}
# Those that hold other writings, which may be article elements of their own.
OTHERS = {"comment", "comments", "comment-list", "comments-area", "comments-section", "disqus", "related", "related-articles", "related-posts", "replies"}
# A start tag of the first kind ends an open element of the second kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Parts of a page: the main part, and within it or elsewhere an article element.
MAIN, ARTICLE = 1, 2


class _Page(HTMLParser):
    """Blocks of text in page order: (path, part, text); what stands apart is skipped."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, str]] = []
        self.within: list[tuple[int, ...]] = []  # the marked elements around each block
        self.marked: list[bool] = []  # of each marked element, whether it holds other writings
        self.articles: set[int] = set()  # the marked elements that hold an article or main element
        self.open: list[tuple[str, str, bool, int, tuple[int, ...]]] = [("", "", False, 0, ())]  # tag, path, apart, part, marked elements around
        self.line: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            _, path, _, part, marks = next(x for x in reversed(self.open) if x[0] not in INLINE)
            self.blocks.append((path, part, text))
            self.within.append(marks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
            self._close({"p"} | CLOSES.get(tag, set()))
        if tag in VOID:
            if tag == "br":
                self.line.append(" ")
            return
        _, path, apart, part, marks = self.open[-1]
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v) if attrs else ""
        apart = apart or tag in APART or (tag == "header" and not part)
        if tag in ("article", "main") or ("role", "main") in attrs:
            self.articles.update(marks)
        elif named and tag not in ("html", "body"):
            words = MARKS.intersection(named.lower().split())
            if words and tag in INLINE:
                apart = True
            elif words:
                marks = (*marks, len(self.marked))
                self.marked.append(not words.isdisjoint(OTHERS))
        if tag not in INLINE:
            path = f"{path}/{tag}.{named}" if named else f"{path}/{tag}"
        here = ARTICLE if tag == "article" else MAIN if tag == "main" or "main" in named.split() else 0
        self.open.append((tag, path, apart, max(part, here), marks))

    def _close(self, tags: set[str]) -> None:
        """End the innermost open element of these tags, if no other block stands between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.line.append(data)


def blocks(html: str | None) -> list[tuple[str, int, str]]:
    """(path, part, text) of the blocks that may belong to the article; those in an article or main part if there are any."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page._end_block()
    kept = [x for x, marks in zip(page.blocks, page.within) if all(i in page.articles and not page.marked[i] for i in marks)]
    inside = any(part for _, part, _ in kept)
    if not any(part == ARTICLE for _, part, _ in kept):  # articles among comments or related ones may be the page's own
        kept = [x for x, marks in zip(page.blocks, page.within) if page.articles.issuperset(marks)]
    return [x for x in kept if x[1] or not inside]


def _style_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, pages, paths, contents = [], [], [], []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            shown: dict[str, list[str]] = {}
            found = blocks(html)
            for path, part, text in found:
                if part != ARTICLE:
                    shown.setdefault(path, []).append(text)
            hosts += [host] * len(shown)
            pages += [xxhash.xxh3_64_intdigest("\n".join(text for _, _, text in found)) - (1 << 63)] * len(shown)
            paths += shown
            contents += [xxhash.xxh3_64_intdigest("\n".join(x)) - (1 << 63) for x in shown.values()]
        yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.array(paths, pa.string()), pa.array(contents, pa.int64())],
                              names=["host", "page", "path", "content"])


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, noise in zip(batch.column("html").to_pylist(), batch.column("noise").to_pylist()):
            noise = set(noise or ())
            texts.append("\n\n".join(text for path, part, text in blocks(html) if part == ARTICLE or path not in noise))
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                              names=["page_id", "url", "text", "n_chars"])


def main_text(pages: DataFrame, least: float = 0.2, pages_seen: int = 5) -> DataFrame:
    """The article text of every page (page_id, url, html): page_id, url, text, n_chars.

    Menus, headers, footers, notices, adverts, forms and comments go by their element, class, id
    or role. No class, id or role removes an article or main element or what holds one, except
    comments and related articles beside the page's own article. Then each node of the host's style tree gets an importance: the entropy of what its
    pages show there, from 0 (all the same) to 1 (all different); pages with the same text count
    once. Branches below `least` go too, if at least `pages_seen` such pages have them, but nothing
    inside an article element does. Inside a block white space becomes one space; blocks
    are joined by a blank line. A null or empty page has an empty text. Pages without a
    readable host count as one site. Repeated rows give repeated results.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col("url").cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"), host.alias("host"))
    shown = rows.select("host", "html").mapInArrow(_style_nodes, "host string, page long, path string, content long")
    shown = shown.distinct().groupBy("host", "path", "content").count()
    n = F.sum("count")
    entropy = F.log(n) - F.sum(F.col("count") * F.log("count")) / n
    nodes = shown.groupBy("host", "path").agg(n.alias("pages"), (entropy / F.log(n)).alias("importance"))
    noise = nodes.where((F.col("pages") >= pages_seen) & (F.col("importance") < least)).groupBy("host").agg(F.collect_set("path").alias("noise"))
    noise = materialize(pages.sparkSession, noise, "site-styles")  # its true size decides how it is joined
    return rows.join(noise, "host", "left").select("page_id", "url", "html", "noise").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_text(read_table(spark, folder, "pages"))
