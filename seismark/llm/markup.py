"""Lenient HTML parser that extracts text in document order and the text span of each element."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Standard HTML tag names, grouped by parsing or rendering behaviour.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
}
_LIST_TAGS = frozenset("ul ol menu dl table".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9])")


@dataclass(slots=True)
class Element:
    """An HTML element that spans ``pieces[start:end]`` of its page and has ``chars`` visible characters."""

    tag: str
    attributes: str
    parent: Element | None
    start: int
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)

    def attribute_values(self) -> dict[str, str]:
        return {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(self.attributes)
        }

    def holds(self, other: Element) -> bool:
        return self.start <= other.start and other.end <= self.end


class Page:
    """A parsed page: ``elements`` in start-tag order, and text ``pieces`` with None at block boundaries.

    Comments, scripts, styles and the title contribute no text. Missing end tags are inferred and
    unmatched ones are ignored, so any string can be parsed. An element's ``digest`` hashes the tag names
    and text of its subtree. Attributes are excluded because they often vary across pages for the same menu.
    """

    def __init__(self, source: str):
        self.pieces: list[str | None] = []
        self.elements = [Element("", "", None, 0)]
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._open_lists_and_items: list[str] = []
        pos = 0
        for match in _MARKUP.finditer(source):
            self._text(source[pos : match.start()])
            pos = match.end()
            if match["tag"] and match["closing"]:
                self._end_tag(match["tag"].lower())
            elif match["tag"]:
                self._start_tag(match["tag"].lower(), match["attributes"])
        self._text(source[pos:])
        while self._open:
            self._close()

    def _text(self, raw: str) -> None:
        if raw:
            text = (
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#0\1", raw))
                if "&" in raw
                else raw
            )
            self.pieces.append(text)
            if visible_text := text.strip():
                self._open[-1].content.append(visible_text)
                self._open[-1].chars += len(visible_text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            self._end_tag("p", implied=True)
        if tag in _IMPLIED_END_TAGS:
            # A new item closes its open sibling, so only a few items can be on the stack above the nearest list.
            for open_tag in reversed(self._open_lists_and_items):
                if open_tag in _IMPLIED_END_TAGS[tag]:
                    self._end_tag(open_tag)
                if open_tag in _IMPLIED_END_TAGS[tag] or open_tag in _LIST_TAGS:
                    break
        if tag in BLOCK_TAGS:
            self.pieces.append(None)
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag not in BLOCK_TAGS
        ):
            element = Element(tag, attributes, self._open[-1], len(self.pieces))
            self.pieces.append("")
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in _IMPLIED_END_TAGS or tag in _LIST_TAGS:
                self._open_lists_and_items.append(tag)

    def _end_tag(self, tag: str, implied: bool = False) -> None:
        if self._open_tags[tag] and tag not in ("body", "html"):
            # An inline end tag does not close block elements that were opened inside it.
            while (
                tag in BLOCK_TAGS or self._open[-1].tag not in BLOCK_TAGS
            ) and self._close() != tag:
                pass
        elif tag in ("p", "br") and not implied:
            self.pieces.append(None)

    def _close(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in _IMPLIED_END_TAGS or element.tag in _LIST_TAGS:
            self._open_lists_and_items.pop()
        element.end = len(self.pieces)
        if element.tag in BLOCK_TAGS:
            self.pieces.append(None)
        if element.tag == "a":
            element.link_chars = element.chars
        if element.chars:
            element.digest = fingerprint("\0".join([element.tag, *element.content]))
        if element.chars and element.parent:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.content.append(str(element.digest))
        element.content.clear()
        return element.tag


def fingerprint(text: str) -> int:
    """Return a signed 64-bit hash that is stable across processes."""
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), signed=True
    )
