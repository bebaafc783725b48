"""Extract the main text of web pages by removing each site's template.

The first pass hashes every block-level subtree and counts the distinct pages per host that contain
each hash. Only hashes are shuffled, partitioned by host and hash, so a large host is spread across
all tasks. The second pass removes the recurring subtrees.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from skytally.llm.batches import iter_slice_bounds, iter_text_slices, text_udf
from skytally.llm.html_tree import Page
from skytally.llm.main_text import extract_page_text, extract_dedup_text
from skytally.llm.rows import text_or_empty, with_lookup_column
from skytally.llm.urls import extract_host
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import keeps_only_result, materialize

_OUTLINE_TYPE = pa.struct([("content", pa.int64()), ("subtrees", pa.list_(pa.int64()))])
_EXTRACTION_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("template_chars", pa.int64()),
        ("furniture_chars", pa.int64()),
    ]
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Per-host page frequency thresholds for classifying a subtree as part of the site template.

    Outside the article, a subtree must appear on at least ``min_pages`` distinct pages. Inside it,
    the subtree must appear on at least ``min_article_pages`` distinct pages and on at least
    ``min_article_share`` of the host's pages.
    """

    min_pages: int = 3
    min_article_pages: int = 5
    min_article_share: float = 0.8


def extract_main_text(
    pages: DataFrame, recurrence: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Add text, template_chars and furniture_chars columns to a DataFrame of (url, html).

    ``text`` contains the page's remaining blocks in order, separated by blank lines, with character
    references decoded and whitespace collapsed. ``template_chars`` counts characters removed as
    recurring content, and ``furniture_chars`` counts those removed as boilerplate based on markup.

    Null or empty HTML yields empty text, and a page without a host has no template. Captures of the
    same article count as one page, so duplicating a page never empties it. All rows and columns are
    preserved, except that existing columns with the three output names are overwritten.
    """

    @text_udf(from_arrow_type(_EXTRACTION_TYPE))
    def extract_text_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for bounds in iter_slice_bounds(columns[0]):
                rows = zip(*[column[bounds].to_pylist() for column in columns])
                results = [
                    extract_page_text(
                        Page(html), set(recurring or ()), set(site_wide or ())
                    )
                    for html, recurring, site_wide in rows
                ]
                yield pa.array(results, _EXTRACTION_TYPE)

    joined, temp_col = with_lookup_column(
        pages, _page_key(), recurring_subtrees(pages, recurrence)
    )
    template = col(temp_col)
    extraction = extract_text_udf(
        text_or_empty("html"), template.recurring, template.site_wide
    )
    fields = {field: col(temp_col)[field] for field in _EXTRACTION_TYPE.names}
    return joined.withColumn(temp_col, extraction).withColumns(fields).drop(temp_col)


@keeps_only_result
def recurring_subtrees(
    pages: DataFrame, recurrence: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the recurring and site-wide subtree hashes by page key, omitting pages with none."""

    @text_udf(from_arrow_type(_OUTLINE_TYPE))
    def build_outline_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in iter_text_slices(batches):
            yield pa.array(
                [_build_outline(Page(html)) for html in html_batch.to_pylist()],
                _OUTLINE_TYPE,
            )

    outlines = pages.select(
        _page_key().alias("page"),
        extract_host(col("url")).alias("host"),
        build_outline_udf(text_or_empty("html")).alias("outline"),
    )
    outlines = outlines.dropna(subset="host").selectExpr(
        "page", "xxhash64(host) host", "outline.*"
    )
    outlines = materialize(outlines).where("size(subtrees) > 0")
    occurrences = outlines.withColumn("subtree", explode("subtrees"))

    distinct_page_count = count_distinct("content")
    host_counts = materialize(
        outlines.groupBy("host").agg(distinct_page_count.alias("host_pages"))
    )
    subtree_counts = occurrences.groupBy("host", "subtree").agg(
        distinct_page_count.alias("n_pages")
    )
    site_wide_threshold = greatest(
        col("host_pages") * recurrence.min_article_share,
        lit(recurrence.min_article_pages),
    )
    recurring = materialize(
        subtree_counts.where(col("n_pages") >= recurrence.min_pages)
        .join(broadcast_if_small(host_counts), "host")
        .select(
            "host",
            "subtree",
            (col("n_pages") >= site_wide_threshold).alias("is_site_wide"),
        )
    )
    template = struct(
        collect_set("subtree").alias("recurring"),
        collect_set(when(col("is_site_wide"), col("subtree"))).alias("site_wide"),
    )
    matches = occurrences.join(broadcast_if_small(recurring), ["host", "subtree"])
    return matches.groupBy("page").agg(template.alias("template"))


def _page_key() -> Column:
    return struct(
        xxhash64("url").alias("url"), xxhash64(text_or_empty("html")).alias("html")
    )


def _build_outline(page: Page) -> tuple[int, list[int]]:
    content_hash = xxhash.xxh3_64_intdigest(extract_dedup_text(page).encode()) - 2**63
    return content_hash, sorted({element.digest for element in page.elements} - {None})
