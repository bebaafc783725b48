"""Detect benchmark questions in a corpus, even if their numbers, names or units were changed.

Texts are tokenized, and each number, name and unit is replaced by a typed placeholder, or *slot*:

    Tom walks 3 km. Is Tom tired?  ->  <name> walks <number> <unit> is <name> tired

Sliding windows over these templates are hashed into join keys. A first pass finds candidate
documents that may share a window with the benchmark; a second aligns only those with the benchmark
items. An alignment is *consistent* if it maps each item value to a single document value, and
distinct names to distinct names. Texts that only share a sentence pattern rarely meet this test.

Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    inline,
    lower,
    max_by,
    size,
    sort_array,
    struct,
    upper,
    when,
    xxhash64,
)

from skytally.llm.rows import document_key, materialize_compact, text_or_empty, without
from skytally.llm.templates import NAME, is_slot, with_template
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import keeps_only_result, materialize


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for detecting benchmark contamination.

    ``window``: number of tokens per hashed window. A shorter item forms a single window.
    ``min_tokens``: minimum number of item tokens to match. A shorter item must match in full.
    ``min_literals``: a window with fewer non-slot tokens must also match on its slot values.
    ``min_item_tokens``: shorter items, such as "Yes.", are ignored as they do not indicate a leak.
    """

    window: int = 8
    min_tokens: int = 13
    min_literals: int = 3
    min_item_tokens: int = 4


@keeps_only_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document key ``doc`` and item_id leaked into that document.

    ``matched_tokens`` counts the item tokens covered by matched windows that are verbatim or part
    of a consistent alignment. ``reparameterised`` is true if a value in such a window was changed.
    Punctuation is ignored, and uppercase and lowercase copies also match. Null texts are treated as
    empty and match nothing. Duplicate rows yield one result, and other columns are ignored.
    """
    item_windows = materialize(_build_benchmark_windows(benchmark, matching))
    widths = sorted(
        row.width for row in item_windows.select("width").distinct().collect()
    )
    widths = widths or [matching.window]
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))

    candidates = materialize_compact(
        _find_candidate_docs(texts, item_windows, widths, matching)
    )
    candidate_texts = texts.join(broadcast_if_small(candidates), "doc", "semi")
    candidate_windows = _extract_windows(
        with_template(candidate_texts), "doc", widths, matching
    )
    item_lookup = item_windows.select(
        "match_key", struct("item", "start", "values").alias("theirs")
    )
    matches = candidate_windows.join(
        broadcast_if_small(item_lookup), "match_key"
    ).selectExpr(
        "doc",
        "theirs.item",
        "theirs.item.origin",
        "start - theirs.start AS shift",
        "theirs.start",
        "kinds",
        "theirs.values AS item_values",
        "values AS doc_values",
    )
    return _filter_by_coverage(
        _filter_consistent_matches(materialize(matches)), matching
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return doc_id, contaminated, item_ids, matched_tokens and reparameterised for each row.

    ``matched_tokens`` is the maximum over the matched items, or 0 for a clean document.
    """
    leaks_by_doc = (
        find_leaks(docs, benchmark, matching)
        .groupBy("doc")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("matched_tokens").alias("matched_tokens"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )
    doc_keys = docs.select(document_key().alias("doc"))
    return doc_keys.join(broadcast_if_small(leaks_by_doc), "doc", "left").selectExpr(
        "doc.doc_id",
        "matched_tokens IS NOT NULL AS contaminated",
        "nvl(item_ids, array()) AS item_ids",
        "nvl(matched_tokens, 0) AS matched_tokens",
        "nvl(reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows that contain a leaked benchmark item, preserving all columns."""
    return without(
        docs, document_key(), find_leaks(docs, benchmark, matching).select("doc")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, matching: ContaminationConfig
) -> DataFrame:
    """Build windows for each item and for its lowercase and uppercase variants.

    The variants are needed because names are detected by capitalisation.
    """
    text = text_or_empty()
    case_variants = array_distinct(array(text, lower(text), upper(text)))
    source_hash = xxhash64(text).alias("origin")
    items = benchmark.select(
        "item_id", source_hash, explode(case_variants).alias("text")
    ).distinct()
    item = expr(
        "struct(item_id, origin, xxhash64(text) AS spelling, size(template) AS n_tokens)"
    )
    items = materialize_compact(with_template(items).withColumn("item", item))
    eligible_items = items.filter(
        col("item.n_tokens") >= max(matching.min_item_tokens, 1)
    )
    return _extract_windows(eligible_items, "item", [matching.window], matching)


def _find_candidate_docs(
    texts: DataFrame,
    item_windows: DataFrame,
    widths: list[int],
    matching: ContaminationConfig,
) -> DataFrame:
    """Return the keys of documents that may share a window with a benchmark item.

    A document containing a window also contains its three *anchors*, the sub-windows that are two
    tokens shorter. One of them starts at a multiple of three, so only those offsets are hashed.
    """
    anchor_width = max(matching.window - 2, 1)
    strides = {
        min(width, anchor_width): max(width - anchor_width, 0) + 1
        for width in reversed(widths)
    }
    starts_sql = f"sequence(1, greatest(width - {anchor_width}, 0) + 1)"
    anchors_sql = f"transform({starts_sql}, start -> xxhash64(slice(kinds, start, {anchor_width})))"
    item_anchors = materialize_compact(
        item_windows.selectExpr(f"explode({anchors_sql}) AS anchor").distinct()
    )

    hashes = _map_windows(
        strides, lambda width: f"xxhash64({_window_elements_sql('template', width)})"
    )
    doc_anchors = with_template(texts).select("doc", explode(hashes).alias("anchor"))
    return (
        doc_anchors.join(broadcast_if_small(item_anchors), "anchor", "semi")
        .select("doc")
        .distinct()
    )


def _map_windows(
    strides: dict[int, int], build_window_sql: Callable[[int], str]
) -> Column:
    """Evaluate the SQL from ``build_window_sql(width)`` at each ``start``, per width and stride.

    A text shorter than the width forms a single window.
    """
    array_exprs = [
        f"transform(sequence(0, greatest(size(template) - {width}, 0), {stride}),"
        f" start -> {build_window_sql(width)})"
        for width, stride in strides.items()
    ]
    return concat(*map(expr, array_exprs))


def _window_elements_sql(array_col: str, width: int) -> str:
    """Build SQL that reads each element of a window by index.

    Inside a lambda, ``slice`` would copy the whole array for every window.
    """
    return ", ".join(f"get({array_col}, start + {offset})" for offset in range(width))


def _extract_windows(
    texts: DataFrame, key_col: str, widths: list[int], matching: ContaminationConfig
) -> DataFrame:
    def build_window_sql(width: int) -> str:
        kinds_sql = f"array_compact(array({_window_elements_sql('template', width)}))"
        values_sql = f"transform(array_compact(array({_window_elements_sql('tokens', width)})), t -> lower(t))"
        return f"named_struct('start', start, 'kinds', {kinds_sql}, 'values', {values_sql})"

    windows = _map_windows(dict.fromkeys(widths, 1), build_window_sql)
    n_literals = size(F.filter("kinds", lambda kind: ~is_slot(kind)))
    match_key = when(n_literals >= matching.min_literals, xxhash64("kinds"))
    return texts.select(key_col, inline(windows)).withColumns(
        {
            "width": size("kinds"),
            "match_key": match_key.otherwise(xxhash64("kinds", "values")),
        }
    )


def _filter_consistent_matches(matches: DataFrame) -> DataFrame:
    """Keep matched windows that are verbatim or part of an alignment with consistent slots."""
    alignment_cols = ["doc", "origin", "shift"]
    slots = matches.select(
        *alignment_cols, inline(arrays_zip("kinds", "item_values", "doc_values"))
    )
    substitutions = slots.filter(is_slot(col("kinds"))).distinct()

    def find_ambiguous_alignments(df: DataFrame, value_col: str) -> DataFrame:
        return (
            df.groupBy(*alignment_cols, value_col)
            .count()
            .filter("count > 1")
            .select(*alignment_cols)
        )

    inconsistent = find_ambiguous_alignments(substitutions, "item_values").union(
        find_ambiguous_alignments(
            substitutions.filter(col("kinds") == NAME), "doc_values"
        )
    )
    windows = matches.selectExpr(
        *alignment_cols,
        "item",
        "start",
        "size(kinds) AS width",
        "item_values != doc_values AS changed",
    )
    changed_windows = windows.filter("changed").join(
        inconsistent, alignment_cols, "anti"
    )
    return windows.filter("NOT changed").unionByName(changed_windows)


def _filter_by_coverage(windows: DataFrame, matching: ContaminationConfig) -> DataFrame:
    token_index = explode(expr("sequence(start, start + width - 1)")).alias("token")
    coverage = (
        windows.select("doc", "item", "changed", token_index)
        .groupBy("doc", "item")
        .agg(
            count_distinct("token").alias("matched_tokens"),
            F.max("changed").alias("changed"),
        )
        .filter(f"matched_tokens >= least(item.n_tokens, {matching.min_tokens})")
    )
    return coverage.groupBy("doc", "item.item_id").agg(
        F.max("matched_tokens").alias("matched_tokens"),
        max_by("changed", struct("matched_tokens", ~col("changed"))).alias(
            "reparameterised"
        ),
    )
