"""Main text of web pages, with the template that a site repeats removed.

Every container element of a page gets a hash of its tag, its text and the
hashes inside it, and one of its structure alone: tags, class names and links,
whatever the words and however often an item repeats.  Spark counts for each host
on how many different pages each hash occurs; what recurs on many of them belongs
to the site's template and is deleted wherever it stands.  Structure tells a
template only outside of ``main`` and ``article``, on pages that have one.  Copies of one page count once, and the inside of an
article never counts as template, so repeated articles stay whole; on a page
without article elements, its ``main`` element is the article.  Elements
that HTML itself marks as something else than content go too, which covers
menus and adverts that a small site shows only once.  An article inside them
stays, as a class name often tells about the layout of the whole page.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from courtline.llm.tables import read_table
from courtline.session import run_folder

LEAST_PAGES = 5  # a template recurs on so many different pages of its host, however large that is

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text runs on within a line.
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong "
                   "strike sub sup time tt u var".split())
# Elements that never hold main text.
NEVER_CONTENT = frozenset("head script style noscript template iframe object svg canvas button select textarea "
                          "input dialog menu annotation annotation-xml".split())
# Elements that hold none either, but may be wrapped around an article.
AROUND_CONTENT = frozenset("form header footer aside nav".split())
# How surely a text inside these elements is main text; 0 elsewhere.
RANKS = {"main": 1, "article": 2}
HIGHEST_RANK = 2
# Words in class, id or role that mark an element as something else than content.
MARKED = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies "
                   "menu navbar navigation newsletter notice popup promo related share sidebar social "
                   "sponsored".split())
# Words that mark an area of reader comments, where articles are comments too.
COMMENTS = frozenset("comment comments commentlist commentform commentbox respond reply replies disqus livefyre "
                     "giscus utterances talkback".split())
# Parts of a class name that say what an element has, lacks or is filed under, or its state, not what it is.
DESCRIBES = re.compile(r"(?:^(?:category|tag)|(?:^|[-_])(?:with|without|has|no))[-_].*"
                       r"|^.*[-_](?:open|closed|enabled|disabled)$")
# Ids of elements around the content; their classes describe the layout.
WRAPPERS = frozenset("content main page wrapper".split())
# Start tags that end an open element of the given names.
ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LETTERS = re.compile(r"[a-z]+")

ELEMENTS = "host string, page long, text long, article_rank int, subtree long"


def marks(attrs: list[tuple[str, str | None]]) -> set[str]:
    """Words in class, id and role that say what an element is."""
    names = [(name, part) for name, value in attrs if name in ("class", "id", "role") and value
             for part in value.lower().split()]
    words = {word for _, part in names for word in LETTERS.findall(DESCRIBES.sub("", part))}
    return words & COMMENTS if any(name == "id" and part in WRAPPERS for name, part in names) else words


class _Element:
    __slots__ = ("tag", "dropped", "rank", "first", "formula", "digest", "shape", "telling")

    def __init__(self, tag: str, dropped: int, rank: int, first: int, formula: bool, classes: str):
        self.tag, self.rank, self.first, self.formula = tag, rank, first, formula
        self.dropped = dropped  # texts up to this rank go
        self.digest = xxhash.xxh64(tag)
        self.shape = [f"{tag}.{classes}"]   # itself, then what is in it, like neighbours once
        self.telling = tag == "a" or tag in AROUND_CONTENT or bool(classes)  # other tags alone are no template


class PageReader(HTMLParser):
    """Collects a page's main text and the hashes of its elements outside articles.

    Texts from ``article_rank`` on are safe from ``templates``.
    """

    def __init__(self, templates: frozenset[int] = frozenset(), article_rank: int = HIGHEST_RANK, by_name: bool = True):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.shapes: set[int] = set()
        self.templates = templates
        self.article_rank = article_rank
        self.found: tuple[set[int], ...] = tuple(set() for _ in range(HIGHEST_RANK))  # by rank
        self.pieces: list[tuple[str, int]] = []  # text and its rank
        self.open: list[_Element] = []
        self.rank = 0

    def read(self, html: str) -> str:
        self.feed(html)
        self.close()
        while self.open:
            self._end()
        if not any(rank == HIGHEST_RANK and text.strip() for text, rank in self.pieces):
            self.article_rank = RANKS["main"]
        return " ".join("".join(text for text, _ in self.pieces).split())

    def subtrees(self) -> set[int]:
        """Hashes of the elements outside the article, once the page is read."""
        has_article = any(rank and text.strip() for text, rank in self.pieces)
        return set(self.shapes if has_article else ()).union(*self.found[:self.article_rank])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        formula = tag == "math" or bool(self.open) and self.open[-1].formula
        if tag not in INLINE:
            self.pieces.append((" ", self.rank))
            if tag not in VOID and not formula:
                self._end_implied(tag)
        if tag in VOID:
            return
        classes = " ".join(value or "" for name, value in attrs if name == "class") if attrs else ""
        self.open.append(_Element(tag, self._dropped(tag, attrs), self.rank, len(self.pieces), formula, classes))
        self.rank = max(self.rank, RANKS.get(tag, 0))

    def _dropped(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """The highest rank of the texts that go with an element; -1 if it stays."""
        if any(name == "hidden" for name, _ in attrs) or tag in NEVER_CONTENT:
            return HIGHEST_RANK
        if not self.by_name:
            return -1
        words = marks(attrs) if attrs else set()
        if tag in ("html", "body", *RANKS):
            # An article within an article may be a comment on it.
            comment = tag == "article" and self.rank == HIGHEST_RANK and not COMMENTS.isdisjoint(words)
            return HIGHEST_RANK if comment else -1
        if not COMMENTS.isdisjoint(words) or tag in ("aside", "nav") and self.rank:
            return HIGHEST_RANK
        around = tag in AROUND_CONTENT and not (tag == "header" and self.rank)
        return self.rank if around or not MARKED.isdisjoint(words) else -1

    def _end_implied(self, tag: str) -> None:
        """End a paragraph before the next block, and an item before the next item of its list."""
        ended = ENDS_ITSELF.get(tag, frozenset()) | {"p"}
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag in ended:
                self._end_down_to(depth)
            elif self.open[depth].tag not in INLINE:
                break

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                self._end_down_to(depth)
                break

    def _end_down_to(self, depth: int) -> None:
        while len(self.open) > depth:
            self._end()

    def _end(self) -> None:
        element = self.open.pop()
        self.rank = element.rank
        digest = element.digest.intdigest() - (1 << 63)
        if self.open:
            self.open[-1].digest.update(digest.to_bytes(8, "little", signed=True))
        shape = 0
        if not element.rank:
            shape = xxhash.xxh64_intdigest("<".join(element.shape)) - (1 << 63)
            if self.open:
                around = self.open[-1]
                around.telling |= element.telling
                if str(shape) != around.shape[-1]:
                    around.shape.append(str(shape))
        if element.tag in INLINE:
            return
        if element.rank < self.article_rank and len(self.pieces) > element.first \
                and not (element.formula or element.tag in ("html", "body", *RANKS)):
            self.found[element.rank].add(digest)
            if shape and element.telling:
                self.shapes.add(shape)
            if digest in self.templates or shape and element.telling and shape in self.templates:
                element.dropped = max(element.dropped, element.rank)
        if element.dropped >= 0:
            # What surrounds an article goes without it.
            self.pieces[element.first:] = [piece for piece in self.pieces[element.first:] if piece[1] > element.dropped]
        self.pieces.append((" ", self.rank))

    def handle_data(self, data: str) -> None:
        self.pieces.append((data, self.rank))
        if self.open:
            self.open[-1].digest.update(" ".join(data.split()).encode("utf-8", "replace"))


def host_of(url: Column) -> Column:
    """Host in an address, in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def page_elements(pages: DataFrame, by_name: bool = True) -> DataFrame:
    """Hashes of the elements that may belong to a template: ``subtree``, with facts of their page.

    ``pages`` has ``host``, ``html`` and its hash ``page``; ``text`` is a hash of the page's text.
    """
    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for host, html, number in zip(batch.host, batch.html, batch.page):
                page = PageReader(by_name=by_name)
                text = xxhash.xxh64_intdigest(page.read(html)) - (1 << 63)
                found += [(host, number, text, page.article_rank, subtree) for subtree in page.subtrees()]
            yield pd.DataFrame(found, columns=["host", "page", "text", "article_rank", "subtree"])

    return pages.select("host", "html", "page").mapInPandas(subtrees, ELEMENTS)


def site_templates(elements: DataFrame) -> DataFrame:
    """The elements that recur on different pages of a host, as rows of ``host`` and ``subtree``."""
    return (elements.select("host", "text", "subtree").distinct()
                    .groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("pages"))
                    .filter(F.col("pages") >= LEAST_PAGES).select("host", "subtree"))


@F.pandas_udf(BinaryType())
def compressed(html: pd.Series) -> pd.Series:
    """Pages as they move between executors, where they are by far the largest part."""
    return pd.Series([zlib.compress(page.encode(), 1) for page in html], dtype=object)


def main_text(page: Column, templates: Column, article_rank: Column, by_name: bool) -> Column:
    """Main text of compressed pages, given the hashes of the template elements on each."""
    @F.pandas_udf(StringType())
    def read(pages: pd.Series, templates: pd.Series, article_rank: pd.Series) -> pd.Series:
        return pd.Series([PageReader(frozenset(() if known is None else known.tolist()), rank, by_name)
                          .read(zlib.decompress(page).decode())
                          for page, known, rank in zip(pages, templates, article_rank)], dtype=object)

    return read(page, templates, article_rank)


def extract_text(pages: DataFrame, by_name: bool = True) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, empty if a page has none.

    A null page is empty; pages without address form one host.  Blocks follow
    in page order, joined by one space, and white space inside them is one space.

    With ``by_name`` off, only what recurs on a host is taken for its template, and
    no element for its tag or class; small hosts then keep their menus.
    """
    known = pages.select("page_id", "url", host_of(F.col("url")).alias("host"),
                         F.coalesce("html", F.lit("")).alias("html")).withColumn("page", F.xxhash64("html"))
    folder = run_folder(pages.sparkSession, "templates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        # Read back from storage, its size is known: Spark sends a small table to every
        # executor, and joins a large one by key.
        table.write.parquet(f"{folder}/{name}")
        return pages.sparkSession.read.schema(table.schema).parquet(f"{folder}/{name}")

    elements = stored(page_elements(known, by_name), "elements")
    recurring = stored(site_templates(elements), "recurring")
    # A page gets only the template elements that it has itself.
    templates = stored(elements.join(recurring, ["host", "subtree"], "left_semi").groupBy("host", "page")
                               .agg(F.collect_set("subtree").alias("templates"),
                                    F.first("article_rank").alias("article_rank")), "pages")
    moved = known.select("page_id", "url", "host", "page", compressed("html").alias("content"))
    return moved.join(templates, ["host", "page"], "left").select(
        "page_id", "url",
        main_text(F.col("content"), F.col("templates"), F.coalesce("article_rank", F.lit(HIGHEST_RANK)), by_name)
        .alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages, with its length in characters."""
    return extract_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
