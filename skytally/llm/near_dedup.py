"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each pair of m half-keys
forms a table key (Andoni and Indyk, 2006), so m(m - 1) / 2 tables need only m half-keys: 72
minhashes instead of 1,656 with the default settings. Identical shingle sets are first collapsed
into one node, and only half-keys shared with another node are paired, so a text with no near
duplicate produces almost no keys. A large cluster of near duplicates would produce almost the same
bucket in every table, so it gets one bucket per half-key instead.

Only the connected components are needed, so a bucket's pairs are not enumerated up front. Three
candidate passes run in sequence, each limited to buckets that still span multiple components:

1. Compare each member with the bucket's most typical member.
2. Compare each member outside the bucket's largest component with a random member.
3. Compare each member still outside it with all others in a tiled join, so no edge is missed.

A guaranteed upper bound on similarity prunes most pairs; the rest are verified on the full sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from skytally.llm.components import merge_components
from skytally.llm.minhash import (
    MinHashConfig,
    are_similar,
    may_be_similar,
    outline,
    similarity_upper_bound,
    sketch,
)
from skytally.llm.rows import (
    document_key,
    materialize_compact,
    text_or_empty,
    with_lookup_column,
)
from skytally.operators.joins import tiled_join
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import keeps_only_result, materialize


def near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every input row.

    ``component_id`` is the smallest doc_id in the row's connected component (nulls last), and
    ``kept`` is true if it equals the row's doc_id. Text is split on ASCII whitespace and A-Z is
    lowercased. A text shorter than the shingle size forms a single shingle; null or blank texts
    match nothing. Duplicate rows get the same result, and other columns are ignored.
    """
    return _assign_duplicate_groups(docs, similarity).selectExpr(
        "doc.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per duplicate group (the smallest doc_id), preserving all columns."""
    doc_counts = (
        _assign_duplicate_groups(docs, similarity)
        .filter("n_shingles > 0")
        .groupBy("doc", "leader")
        .count()
    )
    keep_flags = doc_counts.filter("doc != leader OR count > 1").selectExpr(
        "doc", "doc = leader AS stays"
    )
    flagged, keep_col = with_lookup_column(
        docs, document_key(), materialize_compact(keep_flags)
    )
    unique_docs = flagged.filter(col(keep_col).isNull()).drop(keep_col)
    canonical_groups = (
        flagged.filter(col(keep_col))
        .drop(keep_col)
        .groupBy(document_key().alias("doc"))
    )
    return unique_docs.union(
        canonical_groups.agg(first(struct("*")).alias("row")).select("row.*")
    )


@keeps_only_result
def _assign_duplicate_groups(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return each row's key (``doc``), n_shingles, and its group's smallest key (``leader``)."""
    sketched = docs.select(document_key(), sketch(text_or_empty(), similarity)).toDF(
        "doc", "of"
    )
    # Materialize the row IDs before using them so that task retries cannot change them.
    rows = materialize(
        sketched.select("doc", "of.*", monotonically_increasing_id().alias("row"))
    )
    set_nodes = (
        rows.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("row").alias("node"))
    )
    set_nodes = materialize_compact(set_nodes)
    nodes = rows.withColumnRenamed("row", "node").join(set_nodes, "node", "semi")

    set_labels = materialize_compact(
        set_nodes.join(
            _find_connected_components(nodes, docs, similarity), "node", "left"
        )
    )
    component = coalesce("component", "node", "row").alias("component")
    labeled = rows.join(set_labels, "set_digest", "left")
    labeled = materialize_compact(labeled.select("doc", "n_shingles", component))
    canonical_keys = materialize_compact(
        labeled.groupBy("component").agg(F.min("doc").alias("leader"))
    )
    return labeled.join(canonical_keys, "component").drop("component")


def _find_connected_components(
    nodes: DataFrame, docs: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return (node, component) for every node that shares an LSH bucket with another node."""
    members = materialize_compact(_build_lsh_buckets(nodes))
    candidates = nodes.join(members.select("node").distinct(), "node")
    candidates = materialize_compact(
        candidates.select("node", "doc", outline().alias("sketch"))
    )
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    texts = texts.join(broadcast_if_small(candidates.select("doc", "node")), "doc")
    texts = materialize_compact(texts.select("node", "text").distinct())

    sketches = candidates.select("node", "sketch")
    labels = candidates.selectExpr("node", "node AS component")
    for pass_index, find_pairs in enumerate(
        (_pair_with_typical_member, _pair_with_random_member, _pair_with_all_members)
    ):
        if (
            pass_index
            and (
                members := materialize_compact(
                    _find_unresolved_members(members, labels)
                )
            ).isEmpty()
        ):
            break
        pairs = find_pairs(members, sketches, similarity.percent)
        labels = merge_components(
            labels, _confirmed(materialize_compact(pairs), texts, similarity)
        )
    return labels


def _build_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with at least two nodes, each in its own component.

    A node's ``typical`` score increases with the number of nodes that share its half-keys.
    """
    half_keys = materialize_compact(nodes.select("node", "halves"))
    half_keys = half_keys.selectExpr("node", "explode(halves) AS half")
    shared_keys = materialize_compact(
        half_keys.groupBy("half").count().filter("count > 1")
    )
    node_keys = half_keys.join(broadcast_if_small(shared_keys), "half").groupBy("node")
    node_keys = node_keys.agg(
        expr("sort_array(collect_set(half)) halves"), expr("sum(count) typical")
    )
    exploded = materialize_compact(node_keys).selectExpr(
        "*", "posexplode(halves) AS (place, half)"
    )
    table_keys = expr(
        "transform(slice(halves, 1, place), other -> xxhash64(half, other))"
    )
    single_bucket_keys = _find_single_bucket_keys(
        exploded.select("half", explode(table_keys).alias("bucket")), shared_keys
    )
    exploded = exploded.join(broadcast_if_small(single_bucket_keys), "half", "left")
    buckets = when(col("is_undivided"), array("half")).otherwise(table_keys)
    members = exploded.select(explode(buckets).alias("bucket"), "node", "typical")
    return _deduplicate_buckets(members).withColumn("component", col("node"))


def _find_single_bucket_keys(
    key_buckets: DataFrame, shared_keys: DataFrame
) -> DataFrame:
    """Find half-keys for which one bucket yields no more pairs than all their per-table buckets.

    The single bucket is a superset of every bucket it replaces, so no candidate pair is lost.
    """
    pair_count = expr("double(count) * (count - 1)")
    bucket_sizes = key_buckets.groupBy("half", "bucket").count().filter("count > 1")
    key_stats = (
        bucket_sizes.groupBy("half")
        .agg(F.sum(pair_count).alias("in_tables"))
        .join(shared_keys, "half")
    )
    selected_keys = key_stats.filter(pair_count <= col("in_tables"))
    return materialize_compact(selected_keys.selectExpr("half", "true AS is_undivided"))


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Keep one bucket per distinct member set, since near duplicates collide in many tables."""
    digests = [bit_xor(xxhash64("node", lit(n))).alias(f"digest_{n}") for n in range(2)]
    buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("size"), *digests)
        .filter("size > 1")
    )
    unique_buckets = buckets.groupBy("digest_0", "digest_1").agg(
        F.min("bucket").alias("bucket")
    )
    unique_buckets = materialize_compact(unique_buckets.select("bucket"))
    return members.join(broadcast_if_small(unique_buckets), "bucket", "semi")


def _find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``outside`` flags members that are not in the bucket's largest component.
    """
    members = materialize_compact(members.select("bucket", "node").join(labels, "node"))
    buckets = members.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = buckets.agg(
        expr("max(struct(count, component)) largest"), count("*").alias("n")
    )
    unresolved = buckets.filter("n > 1").selectExpr(
        "bucket", "largest.component AS largest"
    )
    return members.join(materialize_compact(unresolved), "bucket").selectExpr(
        "bucket", "node", "component", "component != largest AS outside"
    )


def _pair_with_typical_member(
    members: DataFrame, sketches: DataFrame, percent: int
) -> DataFrame:
    """Pair each node with at most one more typical node, so the candidate edges form a forest."""
    pairs = _pair_with_pivots(members, members, col("typical"))
    return _select_best_matches(
        _filter_by_similarity_bound(pairs, sketches, percent), col("rank")
    )


def _pair_with_random_member(
    members: DataFrame, sketches: DataFrame, percent: int
) -> DataFrame:
    pairs = _pair_with_pivots(
        members.filter("outside"), members, xxhash64("bucket", "node")
    )
    return _select_best_matches(
        _filter_by_similarity_bound(pairs, sketches, percent), col("bound")
    )


def _pair_with_all_members(
    members: DataFrame, sketches: DataFrame, percent: int
) -> DataFrame:
    member = struct("node", "component")
    rows = members.join(sketches, "node").select("bucket", member, "sketch", "outside")
    rows = materialize_compact(rows)
    left = rows.filter("outside").drop("outside").toDF("bucket", "a", "sketch_a")
    right = rows.toDF("bucket", "b", "sketch_b", "outside")
    needs_comparison = expr(
        "a.component != b.component AND (NOT outside OR a.node < b.node)"
    )
    is_candidate = may_be_similar(col("sketch_a"), col("sketch_b"), percent)
    pairs = tiled_join(left, right, ["bucket"]).filter(needs_comparison & is_candidate)
    return pairs.select("a", "b").distinct()


def _pair_with_pivots(
    query_nodes: DataFrame, members: DataFrame, rank: Column
) -> DataFrame:
    """Pair each query node (``a``) with the top-ranked member (``b``) of each of its buckets."""
    pivot = F.max(struct(rank.alias("rank"), "node", "component")).alias("pivot")
    paired = query_nodes.join(
        materialize_compact(members.groupBy("bucket").agg(pivot)), "bucket"
    )
    endpoints = (
        "struct(node, component) AS a",
        "struct(pivot.node, pivot.component) AS b",
    )
    return (
        paired.filter("component != pivot.component")
        .selectExpr(*endpoints, "pivot.rank")
        .distinct()
    )


def _filter_by_similarity_bound(
    pairs: DataFrame, sketches: DataFrame, percent: int
) -> DataFrame:
    bound = similarity_upper_bound(col("sketch_a"), col("sketch_b"))
    return (
        _join_pair_values(pairs, sketches)
        .withColumn("bound", bound)
        .filter(col("bound") >= percent)
    )


def _select_best_matches(pairs: DataFrame, score: Column) -> DataFrame:
    return pairs.groupBy("a").agg(F.max(struct(score, "b")).b.alias("b"))


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    is_match = are_similar(col("text_a"), col("text_b"), similarity)
    edges = _join_pair_values(pairs, texts).filter(is_match)
    return edges.selectExpr("a.component AS a", "b.component AS b")


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join a (node, value) table onto both endpoints of each pair.

    The pivot side is joined last, so its value is replicated only after the shuffles.
    """
    for endpoint in "ab":
        lookup = values.toDF("node", f"{values.columns[1]}_{endpoint}")
        pairs = pairs.join(lookup, col(endpoint).node == col("node")).drop("node")
    return pairs
