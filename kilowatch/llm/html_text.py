"""Extract the main text of web pages with paths that a host's pages agree on.

Each page's containers are scored by the prose below them. The smallest container
that holds most of a page's prose shows where its article is. It is widened to the
whole article or, without such an element, until it holds all prose, and gets the
page's vote. Votes name a
generalised path, the tags and classes from the root down without numbers, so
pages made from one template vote alike. Spark counts the votes per host, and
every page is then extracted again with its host's winning path. A page where that
path holds less prose than its own best container is extracted with the latter.

Menus, page headers, footers, side bars, notices, adverts, forms, reader
comments, scripts and styles are never part of the text. They are recognised by
their tags and roles, and by whole classes and ids. Words that never name a part of an
article, such as ``comment`` or ``cookie``, count anywhere in a class or id. Other words
may, as in ``related-work``, and count there only if links outweigh the prose below.

Defined results: a null or empty page, and one without prose, gives an empty
text. Tags may be left open or closed in the wrong order. White space inside a
block becomes one space, and so do breaks between blocks. Pages with a null
address share one host. Repeated pages vote once each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.text import doc_schema, slices
from kilowatch.session import new_work_dir

#: Share of a page's prose that shows where its article is.
MOST = 0.8

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^\"'<>])*+)>"
    r"|<[/!?a-z][^<>]*+>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that can hold a page's main text.
CONTAINERS = frozenset("article body div main section td".split())
#: Elements that are never part of the main text.
UNWANTED = frozenset("aside button dialog footer form head iframe menu nav object select".split())
#: Elements that hold an article as a whole.
ARTICLES = frozenset(("article", "main"))
#: Elements whose ids name a topic of the article they are in.
TOPICS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
#: Classes, ids and roles of parts that are never part of the main text, except for an article's own header.
UNWANTED_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted related replies search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
UNWANTED_NAMES = UNWANTED_WORDS.union(
    "comment-form comment-list comments-area comments-section cookie-banner cookie-consent cookie-notice main-navigation "
    "newsletter-signup page-footer related-articles related-posts share-buttons site-footer site-header site-navigation "
    "social-links".split()
)
#: Words that never name a part of an article, wherever they stand in a class, id or role.
NEVER_WORDS = frozenset(
    "ad ads advert adverts advertisement comment commentform commentlist comments commentsection consent cookie "
    "cookies disqus newsletter sponsor sponsored".split()
)
HEADERS = frozenset(("header", "masthead"))
#: Elements that an opening tag of the same kind closes.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())
#: Elements that such a tag does not reach beyond.
BARRIERS = (*CONTAINERS, "ul", "ol", "table")


class Page:
    """A page's elements in order, and its pieces of text with the element each lies in."""

    def __init__(self, html: str):
        self.parents, self.unwanted, self.links = [0], [False], [False]
        #: The path of each element as a number, and the number of each step from one path to the next.
        self.paths, self.steps = [0], {}
        #: The outermost article around each element, 0 without one, and elements that may be unwanted.
        self.articles, self.doubtful = [0], []
        self.pieces: list[tuple[int, str]] = []
        #: Open elements from the page down, their tags, and how deep each tag is open.
        self.stack, self.tags, self.depths = [0], [""], {}
        at = 0
        for found in MARKUP.finditer(html):
            if found.start() > at:
                self.pieces.append((self.stack[-1], html[at : found.start()]))
            at = found.end()
            closing, tag = found[2], (found[3] or "").lower()
            if not tag:
                continue
            if tag not in INLINE:
                self.pieces.append((self.stack[-1], " "))
            if closing:
                self.close(tag)
            elif tag not in VOID:
                if tag in SELF_CLOSING and self.depth(tag) > max(self.depth(b) for b in BARRIERS if b != tag):
                    self.close(tag)
                self.open(tag, found[4], self.stack[-1])
                self.depths.setdefault(tag, []).append(len(self.stack))
                self.tags.append(tag)
                self.stack.append(len(self.parents) - 1)
        if at < len(html):
            self.pieces.append((self.stack[-1], html[at:]))
        self.settle_doubts()
        #: Prose directly in each element.
        self.prose = self.lengths(linked=False)

    def depth(self, tag: str) -> int:
        """How deep the innermost open element of this tag lies, 0 if there is none."""
        return (self.depths.get(tag) or [0])[-1]

    def close(self, tag: str) -> None:
        """Close the innermost element of this tag and all that were left open in it."""
        depth = self.depth(tag)
        while depth and len(self.stack) > depth:
            self.depths[self.tags.pop()].pop()
            self.stack.pop()

    def open(self, tag: str, attributes: str, parent: int) -> None:
        named = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if "=" in attributes else {}
        in_article = self.articles[parent] > 0
        if in_article and tag in TOPICS:
            named.pop("id", None)
        bad = tag in UNWANTED or tag == "header" and not in_article
        if named and tag not in ("html", "body", *ARTICLES):
            names = " ".join(named.values()).lower()
            bad = bad or not (UNWANTED_NAMES - HEADERS if in_article else UNWANTED_NAMES).isdisjoint(names.split())
            words = re.split(r"[^a-z]+", names)
            bad = bad or not NEVER_WORDS.isdisjoint(words)
            if not bad and not UNWANTED_WORDS.isdisjoint(words):
                self.doubtful.append(len(self.parents))
        path = self.paths[parent]
        if tag in CONTAINERS:
            classes = ".".join(sorted({re.sub(r"[\d>]+", "", c) for c in named.get("class", "").lower().split()}))
            path = self.steps.setdefault((path, f"{tag}.{classes}" if classes else tag), len(self.steps) + 1)
        self.articles.append(self.articles[parent] or (len(self.parents) if tag in ARTICLES else 0))
        self.parents.append(parent)
        self.paths.append(path)
        self.unwanted.append(bad or self.unwanted[parent])
        self.links.append(tag == "a" or self.links[parent])

    def lengths(self, linked: bool) -> np.ndarray:
        """Length of the wanted text directly in each element, inside or outside links."""
        found = np.zeros(len(self.parents), np.int64)
        for node, text in self.pieces:
            if not self.unwanted[node] and self.links[node] == linked:
                found[node] += len(text.strip())
        return found

    def below(self, lengths: np.ndarray) -> np.ndarray:
        """Sums over each element and all below it."""
        sums = lengths.copy()
        for node in range(len(sums) - 1, 0, -1):
            sums[self.parents[node]] += sums[node]
        return sums

    def settle_doubts(self) -> None:
        """Doubtful elements are unwanted if they have more text in links than outside."""
        if self.doubtful:
            more_links = self.below(self.lengths(linked=True) - self.lengths(linked=False)) > 0
            for node in self.doubtful:
                self.unwanted[node] = self.unwanted[node] or bool(more_links[node])
            for node in range(1, len(self.parents)):
                self.unwanted[node] = self.unwanted[node] or self.unwanted[self.parents[node]]

    def best_path(self) -> tuple[str, int]:
        """Path of the container with the page's article, and how much prose it has."""
        prose = self.below(self.prose)
        node = int(np.flatnonzero(prose >= max(MOST * prose[0], 1)).max(initial=0))
        article = self.articles[node]
        if article and prose[article] == self.prose[np.array(self.articles) > 0].sum():
            node = article
        else:  # no such element, or several
            while prose[node] < prose[0]:
                node = self.parents[node]
        return self.path_text(self.paths[node]), int(prose[node])

    def path_text(self, path: int) -> str:
        """A path's steps from the page down."""
        names, above = [], {number: step for step, number in self.steps.items()}
        while path:
            path, name = above[path]
            names.append(name)
        return ">".join(reversed(names))

    def inside(self, path: str) -> list[bool]:
        """For each element, whether it is in a container with this path."""
        number: int | None = 0
        for name in path.split(">") if path else []:
            number = self.steps.get((number, name))
        inside = [path == ""]
        for node in range(1, len(self.parents)):
            inside.append(inside[self.parents[node]] or self.paths[node] == number)
        return inside

    def text(self, host_path: str | None) -> str:
        """Text in the host's containers, or in the page's own if those have less prose."""
        path, prose = self.best_path()
        inside = self.inside(path if host_path is None else host_path)
        if self.prose[inside].sum() < prose:
            inside = self.inside(path)
        found = "".join([text for node, text in self.pieces if inside[node] and not self.unwanted[node]])
        return " ".join(unescape(found).split())


def votes(prepared: DataFrame) -> DataFrame:
    """One row per page: ``host``, ``path`` and ``prose``."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 22):
            best = [Page(html).best_path() for html in batch.column("text").to_pylist()]
            columns = [batch.column("host"), pa.array([p for p, _ in best], pa.string()), pa.array([n for _, n in best], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["host", "path", "prose"])

    return prepared.select("host", "text").mapInArrow(vote, "host string, path string, prose long")


def main_text(pages: DataFrame, columns: list[str] | None = None, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return ``doc`` (the given columns) and ``text``, the main text of each whole page."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    names = pages.columns if columns is None else columns
    prepared = pages.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"), F.coalesce(html_col, F.lit("")).alias("text"), host.alias("host"))
    counted = votes(prepared).where("prose > 0").groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("prose").alias("prose"))
    winners = counted.groupBy("host").agg(F.max_by("path", F.struct("votes", "prose", "path")).alias("path"))
    # Stored, so that Spark knows its size when it chooses how to join it.
    location = new_work_dir(pages.sparkSession, "host-paths")
    winners.write.parquet(location)
    schema = doc_schema(prepared, "text string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 22):
            pages = zip(batch.column("text").to_pylist(), batch.column("path").to_pylist(), strict=True)
            out = [Page(html).text(path) for html, path in pages]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(out, pa.string())], ["doc", "text"])

    chosen = prepared.join(pages.sparkSession.read.parquet(location), "host", "left").select("doc", "text", "path")
    return chosen.mapInArrow(extract, schema)
