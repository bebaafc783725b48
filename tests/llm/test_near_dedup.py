import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from skytally.llm import near_dedup, queries
from skytally.llm.components import merge_components
from skytally.llm.minhash import MinHashConfig, sketch
from skytally.llm.near_dedup import drop_near_duplicates, near_duplicates
from skytally.plain_sql import load_statement
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words
from tests.support import assert_same_rows, run_duckdb, collect_sorted_rows


def brute_force_near_dedup(texts, shingle_size=5, threshold_percent=80):
    shingles = [
        set(zip(*[text.split()[n:] for n in range(shingle_size)])) for text in texts
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingles[a] & shingles[b]) >= threshold_percent * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)]


def apply_random_edits(tokens, rng, n_edits):
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.randrange(3)}"
    return edited


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb(load_statement("near_duplicates"), sample_dir)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_clusters_and_chains_near_threshold_match_brute_force(spark):
    rng = random.Random(5)
    cluster = [
        apply_random_edits(words("crowd", 70), rng, rng.randint(2, 3))
        for _ in range(300)
    ]
    chain = [words("chain", 400)[start : start + 49] for start in range(0, 300, 5)]
    below_threshold = [words("below", 60)[start : start + 48] for start in (0, 5)]
    texts = [" ".join(tokens) for tokens in cluster + chain + below_threshold]
    rng.shuffle(texts)
    expected = brute_force_near_dedup(texts)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 280
    assert (
        collect_sorted_rows(near_duplicates(documents(spark, list(enumerate(texts)))))
        == expected
    )


def test_large_cluster_needs_one_comparison_per_distinct_text(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    text = concat(lit(generate_text("shared", 100)), (col("id") % 3000).cast("string"))
    docs_df = spark.range(9000).select(col("id").alias("doc_id"), text.alias("text"))
    assert collect_sorted_rows(
        near_duplicates(docs_df).groupBy("component_id").count()
    ) == [(0, 9000)]
    assert sum(pair_counts) < 3100


def test_lsh_buckets_limit_fan_out_without_losing_candidate_pairs(spark):
    rng = random.Random(6)
    texts = [
        " ".join(apply_random_edits(words("crowd", 150), rng, 2)) for _ in range(120)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    nodes_df = docs_df.select(
        "doc_id", sketch(col("text"), MinHashConfig()).halves
    ).toDF("node", "halves")
    memberships = collect_sorted_rows(
        near_dedup._build_lsh_buckets(nodes_df), "node", "bucket"
    )
    assert len(memberships) < 2 * MinHashConfig().n_halves * len(texts)

    buckets = [
        {bucket for node, bucket in memberships if node == n} for n in range(len(texts))
    ]
    for a, b in combinations(nodes_df.collect(), 2):
        assert (
            len(set(a.halves) & set(b.halves)) < 2 or buckets[a.node] & buckets[b.node]
        )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "A\tB"),
        (3, "A\tB"),
        (3, "É"),
    ]
    rows += [(4, "é"), (5, f"{long_text} one"), (6, f"{long_text} two")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (n, "mine") for n in (1, 2, 2, 3, 3, 4, 5)
    ]
    assert collect_sorted_rows(near_duplicates(documents(spark, rows[:5]))) == [
        (None, 1, 3, False),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (2, 0, 2, True),
        (3, 1, 3, True),
    ]
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_minhash_config_derives_n_halves_and_rejects_zero_threshold():
    assert (MinHashConfig().n_halves, MinHashConfig(percent=85).n_halves) == (24, 19)
    with pytest.raises(ValueError):
        MinHashConfig(percent=0)


def test_merge_components_handles_long_chains(spark):
    labels_df = spark.range(600).selectExpr("id AS node", "id AS component")
    edges_df = spark.range(597).selectExpr("id AS a", "id + 3 AS b")
    merged_df = (
        merge_components(labels_df, edges_df)
        .groupBy("component")
        .agg(F.min("node"), count("*"))
    )
    assert collect_sorted_rows(merged_df.drop("component")) == [
        (0, 200),
        (1, 200),
        (2, 200),
    ]
