"""Exact deduplication that shuffles only candidate duplicates.

The first pass builds a Bloom filter of the hashes that occur more than once. In the second, rows
not in the filter are guaranteed unique and skip the shuffle. The rest are grouped by SHA-256, which
also resolves the filter's false positives. Groups are partially aggregated before the shuffle, so
any amount of skew towards one text is safe.

Texts are duplicates if they are identical after removing ASCII whitespace; null counts as empty.
The text with the most code points is kept, with ties broken by smallest doc_id, nulls last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    min_by,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from skytally.llm import bloom
from skytally.llm.rows import text_or_empty
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import keeps_only_result, materialize, scratch_scope


@keeps_only_result
def exact_duplicates(
    docs: DataFrame, max_filter_words: int = bloom.MAX_WORDS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the grouping key text_sha256 for each row.

    Texts are scanned once. Duplicates that tie on both length and id are indistinguishable here and
    get the same ``kept`` flag; ``drop_exact_duplicates`` keeps only one. Other columns are ignored.
    """
    digests = materialize(
        docs.select(
            "doc_id",
            _dedup_sort_key().alias("precedence"),
            _text_digest().alias("text_sha256"),
        )
    )
    key = _bloom_key(col("text_sha256"))
    is_candidate = bloom.might_contain(
        bloom.build_duplicate_filter(digests.select(key), max_filter_words), key
    )
    unique_docs = digests.filter(~is_candidate).selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    candidates = digests.filter(is_candidate)
    groups = candidates.groupBy("text_sha256").agg(
        F.min("precedence").alias("best"), count("*").alias("group_size")
    )
    resolved_candidates = candidates.join(
        broadcast_if_small(materialize(groups)), "text_sha256"
    ).selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "precedence = best AS kept",
        "text_sha256",
    )
    return unique_docs.union(resolved_candidates)


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = bloom.MAX_WORDS
) -> DataFrame:
    """Keep exactly one row per group of duplicate texts, preserving all columns."""
    key = _bloom_key(_text_digest())
    with scratch_scope():
        keys = materialize(docs.select(key.alias("key")))
        is_candidate = bloom.might_contain(
            bloom.build_duplicate_filter(keys, max_filter_words), key
        )
    best_row = min_by(struct("*"), struct(_dedup_sort_key(), xxhash64("text"))).alias(
        "row"
    )
    deduplicated = (
        docs.filter(is_candidate).groupBy(_text_digest().alias("digest")).agg(best_row)
    )
    return docs.filter(~is_candidate).union(deduplicated.select("row.*"))


def _text_digest() -> Column:
    return sha2(regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", ""), 256)


def _bloom_key(digest: Column) -> Column:
    return xxhash64(digest)


def _dedup_sort_key() -> Column:
    return struct(
        (-length(text_or_empty())).alias("shortness"),
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id").alias("doc_id"),
    )
