"""Parse a web page into text blocks and hashed element subtrees. Runs on executors.

Parsing follows browser behavior where it affects the text: tags may be unclosed or closed twice, and scripts and
comments may contain anything. Malformed markup is never rejected, and nesting depth is unlimited.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

from xxhash import xxh3_64_intdigest

# Elements whose content is raw text and is never rendered as part of the page.
_RAW_ELEMENTS = "script style title textarea iframe noscript noembed noframes".split()

# Void elements that separate text blocks.
BREAKS = frozenset({"br", "hr"})

# Elements that begin and end a block of text.
BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul audio button canvas object option select svg template video""".split()
)

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
    "p": HEADINGS,
    **dict.fromkeys(HEADINGS, HEADINGS),
}

ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_NON_RENDERED_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|({'|'.join(_RAW_ELEMENTS)})(?=[\s/>])(?:[^<]++|<(?!/\1[\s>]))*+[^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})>?")
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def split_markup(html: str) -> list[str]:
    """Tokenize HTML into the leading text, followed by each tag's slash, name, attributes and trailing text."""
    return _TAG.split(_NON_RENDERED_MARKUP.sub("", html))


def parse_attributes(markup: str) -> dict[str, str]:
    """Parse the attributes of a start tag, keeping the first occurrence of any duplicate."""
    return {
        name.lower(): unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(markup))
    }


def plain(text: str) -> str:
    """Decode character references in ``text``, then trim it and collapse whitespace to single spaces."""
    text = unescape(text)
    return (
        text.strip()
        if "  " not in text and text.isprintable()
        else " ".join(text.split())
    )


class Element:
    """An HTML element spanning its page's text blocks from ``start`` (inclusive) to ``end`` (exclusive).

    The ``subtree`` hash covers the ancestors' tag names and the structure and text of the element's content.
    Attributes are excluded because templates vary them between pages to mark the active menu item.
    """

    __slots__ = ("name", "attributes", "parent", "start", "end", "path", "subtree")

    def __init__(
        self, name: str, attributes: str, parent: Element | None, start: int
    ) -> None:
        self.name = name
        self.attributes = attributes
        self.parent = parent
        self.start = start
        self.end = start
        self.path = self.subtree = (
            xxh3_64_intdigest(name.encode(), parent.path if parent else 0) >> 1
        )

    def absorb(self, content: bytes) -> None:
        self.subtree = xxh3_64_intdigest(content, self.subtree) >> 1


class Page:
    """A parsed page: text ``blocks``, link character counts per block (``linked``), and non-empty ``elements``.

    Elements are listed in post-order, so the last one is the ``root``.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[str] = []
        self.linked: list[int] = []
        self.elements: list[Element] = []
        self.root = self._innermost = Element("", "", None, 0)
        self._open_names: Counter[str] = Counter()
        self._read(iter(split_markup(html)))

    def _read(self, tokens: Iterator[str]) -> None:
        fragments = [next(tokens).lstrip("\N{BYTE ORDER MARK}")]
        link_chars = 0
        in_link = False
        for closing, name, attributes, text in zip(tokens, tokens, tokens, tokens):
            name = name.lower()
            if name == "a":
                in_link = not closing and "href" in attributes.lower()
            elif name in BLOCK_ELEMENTS or name in BREAKS:
                self._add_block(fragments, link_chars)
                fragments, link_chars = [], 0
                if closing:
                    self._close(name)
                elif name not in BREAKS and not (
                    name == "svg" and attributes.endswith("/")
                ):
                    self._open(name, attributes)
            if text:
                fragments.append(text)
                link_chars += len(text) * in_link
        self._add_block(fragments, link_chars)
        while self._innermost:
            self._close_innermost()

    def _add_block(self, fragments: list[str], link_chars: int) -> None:
        if fragments and (text := plain("".join(fragments))):
            self.blocks.append(text)
            self.linked.append(min(link_chars, len(text)))
            self._innermost.absorb(text.encode())

    def _open(self, name: str, attributes: str) -> None:
        while (
            self._innermost.name == "p"
            or self._innermost.name in _IMPLICITLY_CLOSED_TAGS.get(name, ())
        ):
            self._close_innermost()
        self._innermost = Element(name, attributes, self._innermost, len(self.blocks))
        self._open_names[name] += 1

    def _close(self, name: str) -> None:
        if self._open_names.get(name):
            while self._close_innermost() != name:
                pass

    def _close_innermost(self) -> str:
        element, self._innermost = self._innermost, self._innermost.parent
        self._open_names[element.name] -= 1
        element.end = len(self.blocks)
        if element.end > element.start:
            self.elements.append(element)
            if element.parent:
                element.parent.absorb(element.subtree.to_bytes(8))
        return element.name
