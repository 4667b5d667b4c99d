"""Extract the main text of web pages by removing their site template.

Every element subtree is hashed, Spark counts the hashes per host, and subtrees that recur across many
pages of a host are removed. This misses per-page boilerplate, such as ads and reader comments, and hosts
with too few pages to detect a template, so markup heuristics remove the rest.

Pages are parsed twice, once for counting and once for removal. This is cheaper than storing and shuffling
the parsed trees, and the aggregation only needs the hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    lower,
    regexp_extract,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from grainwise.llm.html_tree import Subtree
from grainwise.llm.page_layout import PageLayout, subtree_block_mask
from grainwise.llm.tasks import BatchColumns, map_batches, slice_batches
from grainwise.operators.joins import lookup
from grainwise.session import materialize

# Sentinel added to every page's digests, so one aggregation counts both a host's pages and its subtrees.
_WHOLE_PAGE_DIGEST = -1

# Tags that contain body text.
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 li p pre".split())


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count (`pages`) and fraction (`share`) of a host's pages that a template subtree must appear on."""

    pages: int
    share: float

    def holds(self, page_count: Column, host_page_count: Column) -> Column:
        return (page_count >= self.pages) & (page_count >= self.share * host_page_count)


# The share is low because a site has several layouts and rotates its ads and teasers.
OUTSIDE_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=3, share=0.005)
# Articles quote each other, so removing text from an article requires a stricter threshold.
INSIDE_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=8, share=0.7)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or an empty string if there is none."""
    pattern = (
        r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return lower(regexp_extract(coalesce(url, lit("")), pattern, 1))


def _candidate_block_mask(layout: PageLayout) -> list[bool]:
    """Return a mask of the blocks that may belong to the article, using only this page's markup."""
    page = layout.page
    if any(layout.in_article):
        candidates = layout.in_article
    else:
        candidates = [
            2 * link_chars <= len(block)
            for block, link_chars in zip(page.blocks, page.linked, strict=True)
        ]
    return [
        is_candidate and not is_boilerplate
        for is_candidate, is_boilerplate in zip(
            candidates, layout.in_furniture, strict=True
        )
    ]


def _compute_subtree_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[BatchColumns]:
    for batch in slice_batches(batches, "html"):
        article_digests, subtree_digests = [], []
        for layout in map(PageLayout, batch["html"].to_pylist()):
            article_text = "\0".join(
                compress(layout.page.blocks, _candidate_block_mask(layout))
            )
            article_digests.append(xxh3_64_intdigest(article_text.encode()) >> 1)
            subtree_digests.append(
                [
                    _WHOLE_PAGE_DIGEST,
                    *{subtree.digest for subtree in layout.page.subtrees},
                ]
            )
        yield batch["site"], article_digests, subtree_digests


def _find_site_templates(
    pages: DataFrame,
    outside_threshold: RecurrenceThreshold,
    inside_threshold: RecurrenceThreshold,
) -> DataFrame:
    """Collect the digests that meet each threshold, per site. The minimum page share bounds the size of the arrays."""
    pages_with_host = pages.filter(extract_host(col("url")) != "").select(
        "site", "html"
    )
    page_digests = map_batches(
        pages_with_host,
        _compute_subtree_digests,
        "site bigint, article bigint, digests array<bigint>",
    )
    # Count distinct articles, so that a heavily duplicated article is not mistaken for the template.
    counts = (
        page_digests.select("site", "article", explode("digests").alias("digest"))
        .groupBy("site", "digest")
        .agg(count_distinct("article").alias("pages"))
    )
    counts = materialize(
        counts.filter(
            col("pages") >= min(outside_threshold.pages, inside_threshold.pages)
        )
    )
    is_total = col("digest") == _WHOLE_PAGE_DIGEST
    totals = counts.filter(is_total).select("site", col("pages").alias("host_pages"))

    def collect_recurring(threshold: RecurrenceThreshold) -> Column:
        return collect_list(
            when(threshold.holds(col("pages"), col("host_pages")), col("digest"))
        )

    counts_with_totals = lookup(counts.filter(~is_total), totals, "site")
    return counts_with_totals.groupBy("site").agg(
        collect_recurring(outside_threshold).alias("around"),
        collect_recurring(inside_threshold).alias("inside"),
    )


def _find_template_subtrees(
    layout: PageLayout, outside_digests: Container[int], inside_digests: Container[int]
) -> list[Subtree]:
    """Return the subtrees that match the template digests for their location, inside or outside the article.

    If the markup identifies no article, non-recurring prose and its prose siblings are treated as the article.
    If every block recurs, the page is a duplicate, and its article is its longest group of sibling prose elements.
    """
    page, in_article = layout.page, layout.in_article
    if not any(in_article):
        prose = [node for node in page.subtrees if node.tag in _PROSE_TAGS]
        article_parents = {
            node.parent for node in prose if node.digest not in outside_digests
        }
        if all(
            subtree_block_mask(
                page, [node for node in page.subtrees if node.digest in outside_digests]
            )
        ):
            chars_by_parent: Counter[int] = Counter()
            for node in prose:
                chars_by_parent[node.parent] += (
                    len(page.blocks[node.first]) - page.linked[node.first]
                )
            article_parents = {parent for parent, _ in chars_by_parent.most_common(1)}
        in_article = subtree_block_mask(
            page, [node for node in prose if node.parent in article_parents]
        )
    article_cumsum = [0, *accumulate(in_article)]
    return [
        node
        for node in page.subtrees
        if node.digest
        in (
            inside_digests
            if article_cumsum[node.last] > article_cumsum[node.first]
            else outside_digests
        )
    ]


def _extract_page_text(
    html: str, outside_digests: Container[int], inside_digests: Container[int]
) -> tuple[str, int]:
    layout = PageLayout(html)
    in_template = subtree_block_mask(
        layout.page, _find_template_subtrees(layout, outside_digests, inside_digests)
    )
    content_mask = [
        is_candidate and not is_template
        for is_candidate, is_template in zip(
            _candidate_block_mask(layout), in_template, strict=True
        )
    ]
    return "\n\n".join(compress(layout.page.blocks, content_mask)), sum(in_template)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
    for batch in slice_batches(batches, "html"):
        sites = batch["site"].to_pylist()
        templates = {
            site: [
                set(batch[col_name][row].as_py() or ())
                for col_name in ("around", "inside")
            ]
            for site, row in {site: row for row, site in enumerate(sites)}.items()
        }
        pages = zip(batch["html"].to_pylist(), sites, strict=True)
        results = [_extract_page_text(html, *templates[site]) for html, site in pages]
        texts, template_block_counts = map(list, zip(*results, strict=True))
        yield batch["page_id"], batch["url"], texts, list(
            map(len, texts)
        ), template_block_counts


def extract_main_text(
    pages: DataFrame,
    outside_threshold: RecurrenceThreshold = OUTSIDE_ARTICLE_THRESHOLD,
    inside_threshold: RecurrenceThreshold = INSIDE_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Extract the article text from the full HTML of each row of `pages` (`page_id`, `url`, `html`).

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    in page order by two newlines. Null or empty HTML yields empty text. A page whose URL is null or has no host
    has no site template and is cleaned by markup heuristics only. Duplicate rows count once for template
    detection, but each produces an output row.

    Args:
        outside_threshold: threshold at which a subtree outside the article is treated as template.
        inside_threshold: threshold at which a subtree inside the article is treated as template.

    Returns:
        `page_id`, `url`, `text`, `n_chars` (code points), and `template_blocks`, the number of blocks
        removed as template.
    """
    pages_with_site = pages.select(
        col("page_id").cast("bigint"),
        "url",
        coalesce("html", lit("")).alias("html"),
        xxhash64(extract_host(col("url"))).alias("site"),
    )
    pages_with_template = lookup(
        pages_with_site,
        materialize(
            _find_site_templates(pages_with_site, outside_threshold, inside_threshold)
        ),
        "site",
        "left",
    )
    schema = (
        "page_id bigint, url string, text string, n_chars bigint, template_blocks int"
    )
    return map_batches(pages_with_template, _extract, schema)
