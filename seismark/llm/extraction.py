"""Extract the main text of web pages by removing site templates and boilerplate.

The first pass hashes the DOM subtrees of every page and counts them per host. Subtrees that recur on many
of a host's pages form its template, and the second pass removes them regardless of their markup.

Frequency counts miss boilerplate that varies between pages, such as reader comments and rotating adverts,
and the templates of hosts with few pages. Remaining elements are therefore also removed if their markup
identifies them as boilerplate.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Set
from itertools import accumulate, dropwhile, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.llm.frames import (
    unique_column_name,
    text_bytes,
    with_batch_columns,
    materialize,
)
from seismark.llm.markup import BLOCK_TAGS, Element, Page, fingerprint
from seismark.llm.texts import decode_strings
from seismark.operators.keys import join_lookup

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu nav "
    "navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())

# A class or id is classified by its last word, ignoring these layout and position words.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container form icons inner item items left links list outer panel "
    "posts right section slot stories thread top unit widget wrap wrapper".split()
)

# Prefixes of modifier classes like ``has-sidebar`` or ``content-sidebar``, which do not identify an element's role.
_QUALIFIERS = frozenset("category content has no tag with".split())

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | frozenset(
    "blockquote dd dt figcaption li p pre td th tr".split()
)
_LINK_LIST_TAGS = frozenset("div ol section table ul".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def extract_main_text(
    pages: DataFrame,
    *,
    min_pages: int = 4,
    min_share: float = 0.4,
    min_box_share: float = 0.01,
    trust_markup: bool = True,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add ``text``, the article's blocks in document order, one per line, with whitespace collapsed.

    A subtree is part of the template if it appears on at least ``min_pages`` distinct pages of a host and on
    at least ``min_share`` of that host's pages. Because a site may have many layouts, the lower threshold
    ``min_box_share`` applies to a *box*: a container outside the marked-up articles or, if there are none,
    one with less than half of the page's text. Paragraphs inside an article are always kept, so a commonly
    quoted passage is not treated as template. If ``trust_markup`` is false, only the template is removed.

    Duplicate rows and copies of a page are counted once, but each still gets its text. Pages with a null or
    hostless URL have no template. Null, empty and textless pages produce an empty string. All articles on a
    page are kept, including duplicates, and long pages are not truncated.
    """
    host_col = unique_column_name(pages, "_host")
    template_col = unique_column_name(pages, "_template")
    templates_df = find_site_templates(
        pages, min_pages, min_share, min_box_share, url_column, html_column
    )
    lookup_df = templates_df.groupBy(F.col("host").alias(host_col)).agg(
        F.unhex(
            F.concat_ws("", F.collect_list(F.lpad(F.hex("subtree"), 16, "0")))
        ).alias(template_col)
    )
    joined_df = join_lookup(
        pages.withColumn(host_col, _host(url_column)), lookup_df, [host_col], "left"
    )

    def extract_batch(sources: pa.Array, templates: pa.Array) -> dict[str, list[str]]:
        keys = {
            packed: frozenset(np.frombuffer(packed or b"", ">i8").tolist())
            for packed in templates.unique().to_pylist()
        }
        rows = zip(decode_strings(sources), templates.to_pylist())
        return {
            "text": [
                extract_page_text(source, keys[packed], trust_markup)
                for source, packed in rows
            ]
        }

    return with_batch_columns(
        joined_df,
        "text string",
        extract_batch,
        text_bytes(html_column),
        F.col(template_col),
    ).drop(host_col, template_col)


def find_site_templates(
    pages: DataFrame,
    min_pages: int = 4,
    min_share: float = 0.4,
    min_box_share: float = 0.01,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the ``host``, ``subtree`` key and ``pages`` count of each template subtree. Boxes have odd keys.

    For boxes and other subtrees alike, the number of rows per host is bounded by the average number of such
    subtrees per page divided by the corresponding minimum share.
    """
    if min_pages < 2 or not 0 < min_box_share <= min_share <= 1:
        raise ValueError(
            "A template needs at least two pages, and shares with 0 < min_box_share <= min_share <= 1"
        )

    def fingerprint_batch(sources: pa.Array) -> dict[str, list]:
        layouts = [_PageLayout(source) for source in decode_strings(sources)]
        return {
            "content": [fingerprint(layout.text(())) for layout in layouts],
            "subtrees": [
                list({key for _, key in layout.removable()}) for layout in layouts
            ],
        }

    html_df = pages.select(
        _host(url_column).alias("host"), text_bytes(html_column).alias("html")
    ).filter("host != ''")
    hashes_df = with_batch_columns(
        html_df, "content long, subtrees array<long>", fingerprint_batch, F.col("html")
    ).drop("html")
    hashes_df = materialize(hashes_df, "subtrees")
    page_counts_df = hashes_df.groupBy("host").agg(
        F.count_distinct("content").alias("host_pages")
    )
    recurring_df = (
        hashes_df.select("host", "content", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(F.count_distinct("content").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    joined_df = join_lookup(recurring_df, page_counts_df, ["host"])
    required_share = F.when(F.col("subtree") % 2 != 0, min_box_share).otherwise(
        min_share
    )
    return joined_df.filter(
        F.col("pages") >= required_share * F.col("host_pages")
    ).drop("host_pages")


def extract_page_text(
    source: str, template_keys: Collection[int] = (), trust_markup: bool = True
) -> str:
    """Extract the main text of one page, excluding subtrees whose keys are in ``template_keys``."""
    return _PageLayout(source).text(template_keys, trust_markup)


def _host(url_column: str) -> Column:
    host = F.regexp_extract(
        F.col(url_column).cast("string"),
        r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )
    return F.lower(F.coalesce(host, F.lit("")))


class _PageLayout:
    """A parsed page, with its boilerplate elements and the remaining elements that are marked up as content."""

    def __init__(self, source: str):
        self._page = Page(source)
        self._furniture: list[Element] = []
        self._articles: list[Element] = []
        self._mains: list[Element] = []
        self._headlines: list[Element] = []
        wrappers, skip_until = self._wrappers(), 0
        for element in self._page.elements:
            if element.start < skip_until:
                continue
            attrs = element.attribute_values() if element.attributes else {}
            in_article, in_main = (
                bool(seen) and seen[-1].holds(element)
                for seen in (self._articles, self._mains)
            )
            if _is_boilerplate(
                element,
                attrs,
                in_article,
                in_main,
                wrappers.get(id(element), frozenset()),
            ):
                self._furniture.append(element)
                skip_until = element.end
            elif not in_article and (
                element.tag == "article" or attrs.get("itemprop") == "articleBody"
            ):
                self._articles.append(element)
            elif not in_main and (element.tag == "main" or attrs.get("role") == "main"):
                self._mains.append(element)
            elif element.tag == "h1" and not (
                self._headlines and self._headlines[-1].holds(element)
            ):
                self._headlines.append(element)

    def _wrappers(self) -> dict[int, set[str]]:
        """Map the ``id()`` of each wrapper to the heading, ``main`` and ``article`` tags in its subtree.

        A wrapper is an element that contains ``main`` or most of the page's text.
        """
        tags_by_id: dict[int, set[str]] = {}
        for element in self._page.elements:
            if element.tag in _HEADINGS or element.tag in ("main", "article"):
                ancestor = element
                while ancestor and element.tag not in tags_by_id.setdefault(
                    id(ancestor), set()
                ):
                    tags_by_id[id(ancestor)].add(element.tag)
                    ancestor = ancestor.parent
        large_ids = {
            id(element)
            for element in self._page.elements
            if 2 * element.chars > self._page.elements[0].chars
        }
        return {
            element_id: tags
            for element_id, tags in tags_by_id.items()
            if element_id in large_ids or "main" in tags
        }

    def removable(self) -> Iterator[tuple[Element, int]]:
        """Yield each candidate template block and its key, which is its digest with the low bit as a box flag."""
        articles = iter(self._articles)
        half_page_chars = self._page.elements[0].chars / 2
        article = next(articles, None)
        for element in self._page.elements:
            while article and article.end <= element.start:
                article = next(articles, None)
            is_content = article and (
                element.holds(article)
                or element.tag in _PROSE_TAGS
                and article.holds(element)
            )
            # On a page with several articles, one that recurs across pages is a teaser.
            is_teaser = element is article and len(self._articles) > 1
            if (
                element.tag in BLOCK_TAGS
                and element.chars
                and element.tag not in ("body", "main")
            ):
                if is_teaser or not is_content:
                    is_aside = (
                        not (article and article.holds(element))
                        if self._articles
                        else element.chars < half_page_chars
                    )
                    yield element, element.digest & ~1 | (
                        is_aside and element.tag not in _PROSE_TAGS
                    )

    def text(self, template_keys: Collection[int], trust_markup: bool = True) -> str:
        pieces = self._page.pieces.copy()
        _clear_text_spans(
            pieces,
            (
                (element.start, element.end)
                for element, key in self.removable()
                if key in template_keys
            ),
        )
        if trust_markup:
            _clear_text_spans(
                pieces,
                (
                    (element.start, element.end)
                    for element in (*self._furniture, *self._menus())
                ),
            )
            _clear_text_spans(pieces, self._surroundings(pieces))
        blocks = (
            "".join(run)
            for is_text, run in groupby(pieces, lambda piece: piece is not None)
            if is_text
        )
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    def _menus(self) -> Iterator[Element]:
        """Yield the containers outside any article that have a high link density."""
        starts = [article.start for article in self._articles]
        for element in self._page.elements:
            if (
                element.tag in _LINK_LIST_TAGS
                and element.link_chars > 0.8 * element.chars
            ):
                num_preceding = bisect_left(starts, element.end)
                if (
                    not num_preceding
                    or self._articles[num_preceding - 1].end <= element.start
                ):
                    yield element

    def _surroundings(self, pieces: list[str | None]) -> list[tuple[int, int]]:
        """Return the spans outside the marked-up content, given the remaining ``pieces``.

        If the content has no headline, the closest preceding one is kept. However, articles that have no
        headline and are shorter than the surrounding paragraphs are treated as teasers next to an unmarked
        story, in which case no spans are returned.
        """
        content_spans = sorted(
            (element.start, element.end) for element in (*self._mains, *self._articles)
        )
        if not content_spans:
            return []
        outside_pieces = pieces.copy()
        _clear_text_spans(outside_pieces, content_spans)
        headlines = [
            element
            for element in self._headlines
            if _count_remaining_chars(pieces, element)
        ]
        if all(
            _count_remaining_chars(outside_pieces, element) for element in headlines
        ):
            outside_chars = sum(
                _count_remaining_chars(outside_pieces, element)
                for element in self._page.elements
                if element.tag == "p"
            )
            if (
                not self._mains
                and 0 < sum(article.chars for article in self._articles) < outside_chars
            ):
                return []
            content_spans[:0] = [
                (element.start, element.end)
                for element in headlines
                if element.start < content_spans[0][0]
            ][-1:]
        ends = accumulate((end for _, end in content_spans), max, initial=0)
        return list(zip(ends, [*(start for start, _ in content_spans), len(pieces)]))


def _count_remaining_chars(pieces: list[str | None], element: Element) -> int:
    return sum(
        len(piece.strip()) for piece in pieces[element.start : element.end] if piece
    )


def _clear_text_spans(
    pieces: list[str | None], spans: Iterable[tuple[int, int]]
) -> None:
    """Clear the text in the given spans of ``pieces`` in place, preserving block separators."""
    cleared_until = 0
    for start, end in sorted(spans):
        if end > (start := max(start, cleared_until)):
            pieces[start:end], cleared_until = [
                piece and "" for piece in pieces[start:end]
            ], end


def _is_boilerplate(
    element: Element,
    attrs: dict[str, str],
    in_article: bool,
    in_main: bool,
    wrapped_tags: Set[str],
) -> bool:
    """Check whether an element's markup indicates boilerplate. ``wrapped_tags`` is from ``_PageLayout._wrappers``."""
    if (
        element.tag in _BOILERPLATE_TAGS
        or element.tag == "header"
        and not (in_article or in_main)
    ):
        return True
    if element.tag == "form" and not wrapped_tags & {"main", "article", "h1"}:
        return True
    if not attrs or element.tag in ("html", "body", "main"):
        return False
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return True
    if attrs.get("role") in _BOILERPLATE_ROLES:
        return True
    # Classes and ids are weak signals, so they never remove inline text or headings. In an article, ids name topics.
    if (
        element.tag not in BLOCK_TAGS
        or element.tag in _HEADINGS
        or attrs.get("role") == "main"
    ):
        return False
    class_keywords = {_class_keyword(name) for name in attrs.get("class", "").split()}
    id_keyword = _class_keyword(attrs.get("id", ""))
    if not _COMMENT_WORDS.isdisjoint({*class_keywords, id_keyword}):
        return not wrapped_tags & {"main", "h1"}
    keywords = class_keywords if in_article else {*class_keywords, id_keyword}
    return not wrapped_tags and bool(
        keywords & _BOILERPLATE_WORDS
        or "header" in keywords
        and not (in_article or in_main)
    )


def _class_keyword(name: str) -> str:
    """Return the keyword of a class or id, e.g. ``share`` for ``share-buttons`` but ``price`` for ``share-price``."""
    words = [word.lower() for word in _CLASS_WORD.findall(name)]
    return (
        ""
        if _QUALIFIERS.intersection(words[:1])
        else next(dropwhile(_LAYOUT_WORDS.__contains__, words[::-1]), "")
    )
