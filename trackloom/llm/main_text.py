"""Extract the article from a single page, given its site's recurring subtrees. Runs on executors.

Recurrence detects content repeated across a site's pages, regardless of markup. It misses boilerplate that differs
on every page, such as rotating ads and reader comments, and finds nothing on single-page sites. That boilerplate is
detected by tag names, ARIA roles and class names, or by its position outside the article's container.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Container, Iterable
from itertools import accumulate, compress

from trackloom.llm.html_pages import HEADINGS, Element, Page, parse_attributes

# Tag names, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_CONTAINERS = frozenset({"", "body", "div", "td", "form"})
_LISTS = frozenset({"div", "ul", "ol", "table", "section"})
_DOMINANT_SHARE = 0.8


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _element_signature(element: Element) -> tuple:
    """Return a grouping key for similar siblings, such as the paragraphs of an article."""
    return element.parent, element.name, element.attributes


class _PagePruner:
    """Tracks which of a page's text blocks remain as subtrees are removed."""

    def __init__(self, page: Page) -> None:
        self.page = page
        self.stays = bytearray([True]) * len(page.blocks)
        self._attributes = {
            elem: parse_attributes(elem.attributes)
            for elem in page.elements
            if elem.attributes
        }
        self._headlined = _with_ancestors(
            elem for elem in page.elements if elem.name == "h1"
        )

    def delete(self, elements: Iterable[Element]) -> None:
        for element in elements:
            self.stays[element.start : element.end] = bytes(element.end - element.start)

    def keep_only(self, element: Element) -> None:
        self.stays[: element.start] = bytes(element.start)
        self.stays[element.end :] = bytes(len(self.stays) - element.end)

    def prose(self) -> Callable[[Element], int]:
        """Return a function that counts an element's remaining non-link characters, as of this call."""
        blocks = zip(self.page.blocks, self.page.linked, self.stays)
        prefix_sums = [
            0,
            *accumulate(
                (len(text) - link_chars) * retained
                for text, link_chars, retained in blocks
            ),
        ]
        return lambda element: prefix_sums[element.end] - prefix_sums[element.start]

    def _role(self, element: Element) -> str:
        return self._attributes.get(element, {}).get("role", element.name)

    def furniture(self) -> Iterable[Element]:
        """Yield the elements whose markup identifies them as boilerplate."""
        text_len = self.prose()
        primary = self._headlined | _with_ancestors(
            elem for elem in self.page.elements if self._role(elem) == "main"
        )
        for element in self.page.elements:
            attrs = self._attributes.get(element)
            if (
                element.name in _BOILERPLATE_ELEMENTS
                or attrs
                and self._is_set_aside(attrs)
            ):
                yield element
            elif element.name == "form" or attrs and self._has_furniture_name(attrs):
                # Some sites wrap the whole page in a form, or in a class such as "with-sidebar".
                if element not in primary or 2 * text_len(element) <= text_len(
                    self.page.root
                ):
                    yield element

    @staticmethod
    def _is_set_aside(attrs: dict[str, str]) -> bool:
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
        return bool(is_hidden) or attrs.get("role") in _BOILERPLATE_ROLES

    @staticmethod
    def _has_furniture_name(attrs: dict[str, str]) -> bool:
        words = _NAME_WORD.findall(f"{attrs.get('class', '')} {attrs.get('id', '')}")
        return not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))

    def marked(self, role: str) -> Element | None:
        """Return the element with the given role (``main`` or ``article``) that has the most non-link text, if any.

        Teasers (short articles without an ``h1``) are ignored.
        """
        text_len = self.prose()
        non_empty = [
            elem
            for elem in self.page.elements
            if self._role(elem) == role and text_len(elem)
        ]
        min_len = text_len(self.page.root) / 2 if role == "article" else 0
        candidates = [
            elem
            for elem in non_empty
            if elem in self._headlined or text_len(elem) > min_len
        ]
        return max(candidates, key=text_len, default=None)

    def _headlines(self) -> list[Element]:
        """Return the remaining ``h1`` elements, falling back to a lower-level heading that starts the remaining text."""
        text_len = self.prose()
        first_block = self.stays.find(True)
        headings = [
            elem
            for elem in self.page.elements
            if elem.name in HEADINGS and text_len(elem)
        ]
        h1_headings = [elem for elem in headings if elem.name == "h1"]
        return h1_headings or [elem for elem in headings if elem.start == first_block]

    def unmarked_article(self) -> Element:
        """Infer the article's container, falling back to the page root.

        Select the innermost container of the headline that has a large share of the page's non-link text and most
        of the text among its similar siblings.
        """
        text_len, sibling_lens = self.prose(), Counter()
        for elem in self.page.elements:
            sibling_lens[_element_signature(elem)] += text_len(elem)
        headlines = self._headlines()
        headline_ancestors = _with_ancestors(headlines)
        min_len = max(text_len(self.page.root) / 3, 2 * sum(map(text_len, headlines)))
        for elem in self.page.elements:
            is_candidate = elem in headline_ancestors and elem.name in _CONTAINERS
            if is_candidate and text_len(elem) >= max(
                min_len, _DOMINANT_SHARE * sibling_lens[_element_signature(elem)]
            ):
                return elem
        return self.page.root

    def link_lists(self) -> Iterable[Element]:
        """Yield elements with high link density, unless they contain the headline or most of the non-link text."""
        cum_chars = [0, *accumulate(map(len, self.page.blocks))]
        cum_link_chars = [0, *accumulate(self.page.linked)]
        text_len = self.prose()
        for elem in self.page.elements:
            link_density = (cum_link_chars[elem.end] - cum_link_chars[elem.start]) / (
                cum_chars[elem.end] - cum_chars[elem.start]
            )
            is_primary = elem in self._headlined or text_len(
                elem
            ) > _DOMINANT_SHARE * text_len(self.page.root)
            if (
                elem.name in _LISTS
                and link_density >= _DOMINANT_SHARE
                and not is_primary
            ):
                yield elem

    def template(
        self, recurring: Container[int], article: Element | None
    ) -> list[Element]:
        """Return the outermost subtrees that recur on the site, excluding article content.

        Article content can also recur: several articles may quote one passage, or one may be served at many URLs.
        """
        text_len = self.prose()
        content_signatures = {
            _element_signature(elem)
            for elem in self.page.elements
            if elem.subtree not in recurring
        }

        def is_article_content(element: Element) -> bool:
            if article:
                return element.start < article.end and article.start < element.end
            if element in self._headlined:
                return element.name == "h1" or 3 * text_len(element) >= text_len(
                    self.page.root
                )
            return (
                element.name not in _CONTAINERS
                and _element_signature(element) in content_signatures
            )

        repeated = (
            elem
            for elem in self.page.elements
            if elem.parent and elem.subtree in recurring
        )
        return [
            elem
            for elem in repeated
            if elem.parent.subtree not in recurring and not is_article_content(elem)
        ]

    def delete_sparing(
        self, elements: Iterable[Element], container: Element, share: float
    ) -> None:
        """Delete ``elements``, rolling back if at most ``share`` of the non-link text in ``container`` remains."""
        if elements := list(elements):
            snapshot = self.stays.copy()
            len_before = self.prose()(container)
            self.delete(elements)
            if len_before and self.prose()(container) <= share * len_before:
                self.stays = snapshot


def main_text(page: Page, recurring: Container[int], constant: Container[int]) -> str:
    """Return the article's text blocks, joined by spaces.

    Subtrees in ``recurring`` appear on many of the site's pages and are removed outside the article. Subtrees in
    ``constant`` appear on nearly all pages and are also removed inside it, unless they make up nearly all of the
    text, which means the site's pages are near duplicates.
    """
    pruner = _PagePruner(page)
    pruner.delete(pruner.furniture())
    article = pruner.marked("article")
    content_root = article or pruner.marked("main") or page.root
    pruner.delete_sparing(pruner.template(recurring, article), content_root, share=0)
    constant_elements = (elem for elem in page.elements if elem.subtree in constant)
    pruner.delete_sparing(constant_elements, content_root, share=0.25 if article else 0)
    pruner.keep_only(content_root)
    if not article:
        pruner.delete(pruner.link_lists())
        pruner.delete(
            elem
            for elem in page.elements
            if elem.name == "header" and elem.parent.name in ("", "body")
        )
        pruner.keep_only(pruner.unmarked_article())
    return " ".join(compress(page.blocks, pruner.stays))
