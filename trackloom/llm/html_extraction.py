"""Extract the main text of web pages by removing each site's template.

The first pass hashes every element subtree of every page, and Spark counts the pages containing each hash per
host. The second pass removes subtrees that recur across a host's pages, along with boilerplate identified by the
page's own markup. Counting shuffles only hashes and uses partial aggregation, so it tolerates skew where one host
has most of the pages. A subtree must appear on a minimum fraction of its host's pages, which bounds the template
size: at a 1% threshold, a template is at most the size of 100 pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.llm.corpus import or_empty
from trackloom.llm.html_pages import Page
from trackloom.llm.main_text import main_text
from trackloom.llm.tasks import map_rows
from trackloom.operators.joins import Lookup, salted_join
from trackloom.session import materialize

_HOST_IN_URL = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)
_TEMPLATE_CACHE_SIZE = 256


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum count (``min_pages``) and fraction (``min_share``) of a host's distinct pages with a subtree."""

    min_pages: int
    min_share: float

    def holds(self, pages: Column, host_pages: Column) -> Column:
        return (pages >= self.min_pages) & (pages / host_pages >= self.min_share)


def _extract_host(url: Column) -> Column:
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_IN_URL, 1)), F.lit(""))


def _hash_subtrees(pages: Iterator[tuple[str, str]]) -> Iterator[tuple]:
    for host, html in pages:
        page = Page(html)
        if page.blocks:
            yield host, page.root.subtree, sorted(
                {element.subtree for element in page.elements}
            )


def _find_site_templates(
    pages: DataFrame, recurring: RecurrenceThreshold, constant: RecurrenceThreshold
) -> DataFrame:
    """Return each host's ``recurring`` and ``constant`` subtree hashes as space-separated strings.

    Hosts with neither are omitted.
    """

    def concat_hashes(condition: Column) -> Column:
        return F.concat_ws(
            " ", F.collect_list(F.when(condition, F.col("subtree").cast("string")))
        )

    with_host = pages.filter(F.isnotnull("host")).select("host", "html")
    hashed = materialize(
        map_rows(
            with_host, _hash_subtrees, "host string, page long, subtrees array<long>"
        ).distinct()
    )
    host_counts = hashed.groupBy("host").agg(F.count("*").alias("host_pages"))
    subtree_counts = (
        hashed.select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    repeated = materialize(
        subtree_counts.filter(
            F.col("count") >= min(recurring.min_pages, constant.min_pages)
        )
    )
    is_recurring, is_constant = (
        rule.holds(F.col("count"), F.col("host_pages"))
        for rule in (recurring, constant)
    )
    return (
        salted_join(repeated, host_counts, "host", salt_by="subtree")
        .filter(is_recurring | is_constant)
        .groupBy("host")
        .agg(
            concat_hashes(is_recurring).alias("recurring"),
            concat_hashes(is_constant).alias("constant"),
        )
    )


def _extract_partition(pages: Iterator[tuple]) -> Iterator[tuple]:
    @lru_cache(_TEMPLATE_CACHE_SIZE)
    def parse_hashes(serialized: str | None) -> frozenset[int]:
        return frozenset(map(int, (serialized or "").split()))

    for page_id, url, html, recurring, constant in pages:
        text = main_text(Page(html), parse_hashes(recurring), parse_hashes(constant))
        yield page_id, url, text, len(text)


def extract_main_text(
    pages: DataFrame,
    *,
    recurring: RecurrenceThreshold = RecurrenceThreshold(min_pages=3, min_share=0.01),
    constant: RecurrenceThreshold = RecurrenceThreshold(min_pages=6, min_share=0.8),
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    The text consists of the article's blocks in page order, joined by single spaces, with character references
    decoded. Subtrees that meet the ``recurring`` threshold on a host are removed, including rotating ads and
    footers. Within the article, only subtrees that meet the ``constant`` threshold are removed. Duplicate pages
    count once, so a page fetched many times is not mistaken for a template.

    Null or empty HTML produces empty text. If the URL is null or has no host, extraction uses only the page's
    markup. Ids are passed through and may be null or duplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    with_host = pages.select(
        "page_id",
        "url",
        _extract_host(F.col("url")).alias("host"),
        or_empty("html").alias("html"),
    )
    templates = Lookup(_find_site_templates(with_host, recurring, constant))
    with_templates = templates.join(with_host, ["host"], "left", salt_by="page_id")
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    return map_rows(
        with_templates.select("page_id", "url", "html", "recurring", "constant"),
        _extract_partition,
        schema,
    )
