import random
from collections import Counter, defaultdict
from functools import cache
from math import log, log10
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from skytally.llm import lm_scoring, queries, suffix_tree
from skytally.llm.lm_scoring import score_texts
from skytally.llm.suffix_tree import GrowthConfig, grow_suffix_tree
from skytally.plain_sql import load_statement
from skytally.runtime.scratch import materialize
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    run_duckdb,
    collect_sorted_rows,
    settings,
    stored_bytes,
)

GROWTH = GrowthConfig(max_depth=3, min_context_count=10, min_count=3)


def iter_token_contexts(text):
    """Yield ``(contexts, token)`` pairs, where contexts are history suffixes from empty to longest."""
    tokens = ("", *text.lower().split(), "")
    for pos in range(1, len(tokens)):
        yield [
            tokens[pos - n : pos] for n in range(min(pos, GROWTH.max_depth) + 1)
        ], tokens[pos]


class ReferenceSuffixTree:
    def __init__(self, texts, growth=GROWTH):
        self.growth = growth
        self.own, self.probability = cache(self.own), cache(self.probability)
        self.following = defaultdict(Counter)
        for contexts, token in (
            pair for text in texts for pair in iter_token_contexts(text)
        ):
            for context in contexts:
                self.following[context][token] += 1
        diverging = [
            context for context in list(self.following) if self.diverges(context)
        ]
        self.nodes = {()} | {
            context[n:] for context in diverging for n in range(len(context))
        }

    def own(self, context):
        counts = self.following[context]
        frequent = [token for token in counts if counts[token] >= self.growth.min_count]
        return {
            token: (counts[token] - self.growth.discount) / counts.total()
            for token in frequent
        }

    def probability(self, context, token):
        if not context:
            counts = self.following[()]
            return (counts[token] + 1) / (counts.total() + len(counts) + 1)
        discounted_probs = self.own(context)
        lower_order_mass = sum(
            self.probability(context[1:], other) for other in discounted_probs
        )
        backoff = (1 - sum(discounted_probs.values())) / (1 - lower_order_mass)
        return discounted_probs.get(token) or backoff * self.probability(
            context[1:], token
        )

    def diverges(self, context):
        total = self.following[context].total()
        discounted_probs = self.own(context)
        if not context or total < self.growth.min_context_count:
            return False
        prob_pairs = [
            (prob, self.probability(context[1:], token))
            for token, prob in discounted_probs.items()
        ]
        prob_pairs.append(
            (1 - sum(p for p, _ in prob_pairs), 1 - sum(q for _, q in prob_pairs))
        )
        return total * sum(
            p * log(p / q) for p, q in prob_pairs
        ) > self.growth.min_gain * len(discounted_probs)

    def score(self, text):
        states = [
            ([c for c in contexts if c in self.nodes][-1], t)
            for contexts, t in iter_token_contexts(text)
        ]
        score = sum(log10(self.probability(*state)) for state in states)
        return score, sum(len(context) for context, _ in states) / len(states)


def test_scores_match_in_memory_reference(spark):
    rng = random.Random(4)
    phrases = [
        "a b c d",
        "e b c f",
        "G h",
        *"abcdefghijk",
        *[f"rare{n}" for n in range(40)],
    ]
    weights = [30] * 14 + [1] * 40
    lengths = (rng.randint(0, 15) for _ in range(400))
    texts = [" ".join(rng.choices(phrases, weights, k=length)) for length in lengths]
    docs_df = documents(spark, list(enumerate([*texts, "never seen b c"])))
    tree = grow_suffix_tree(docs_df.filter("doc_id < 300"), GROWTH)
    reference = ReferenceSuffixTree(texts[:300])

    assert tree.depth == 3
    assert tree.grams.filter("backoff IS NOT NULL").count() == len(reference.nodes) - 1
    for node in reference.nodes:
        vocabulary = [*reference.following[()], "unknown"]
        assert sum(
            reference.probability(node, token) for token in vocabulary
        ) == pytest.approx(1)
    expected_scores = [
        pytest.approx(reference.score(text)) for text in [*texts, "never seen b c"]
    ]
    for head_rows in (0, 40, 10**6):
        actual = collect_sorted_rows(
            score_texts(docs_df, tree, head_rows), "doc_id", "score", "mean_context"
        )
        assert [row[1:] for row in actual] == expected_scores


def test_default_config_prunes_by_divergence_only(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefgh", k=400)) for _ in range(200)]
    texts += ["a seldom seen b"] * 3 + ["c only once d"] + ["e f g h"] * 30
    docs_df = documents(spark, list(enumerate(texts)))
    tree = grow_suffix_tree(docs_df)
    reference = ReferenceSuffixTree(
        texts, GrowthConfig(min_context_count=1, min_count=1)
    )

    assert {("seldom",), ("only",)} <= reference.nodes
    assert tree.grams.filter("backoff IS NOT NULL").count() == len(reference.nodes) - 1
    assert tree.grams.count() < 8**4 / 4
    actual = collect_sorted_rows(
        score_texts(docs_df.filter("doc_id >= 195"), tree), "doc_id", "score"
    )
    assert [row[1] for row in actual] == pytest.approx(
        [reference.score(t)[0] for t in texts[195:]]
    )


def test_hot_contexts_unencoded_tokens_and_batching_do_not_change_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "HEAD_ROWS", 6)
    monkeypatch.setattr(suffix_tree, "_SHARD_TOKENS", 200)
    monkeypatch.setattr(lm_scoring, "BLOCK_TOKENS", 100)
    rng = random.Random(6)
    phrases = ["a b c d e", "x x x x x", *"abcde", *[f"rare{n}" for n in range(300)]]
    weights = [60] * 7 + [1] * 300
    texts = [" ".join(rng.choices(phrases, weights, k=n % 20)) for n in range(500)]
    docs_df = documents(spark, list(enumerate(texts)))
    tree = grow_suffix_tree(docs_df.filter("doc_id < 400"))
    reference = ReferenceSuffixTree(texts[:400], GrowthConfig())

    assert tree.trunk.value.lengths.max() == 3 and tree.trunk.value.n_coded <= 6
    assert tree.grams.filter("backoff IS NOT NULL").count() == len(reference.nodes) - 1
    actual = collect_sorted_rows(
        score_texts(docs_df, tree), "doc_id", "score", "mean_context"
    )[380:]
    assert [row[1:] for row in actual] == [
        pytest.approx(reference.score(t)) for t in texts[380:]
    ]


def test_pruned_contexts_are_not_materialized(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrst", k=2000)) for _ in range(100)]
    with settings(
        spark, {"spark.sql.shuffle.partitions": "2"}
    ), stored_bytes() as sizes:
        grow_suffix_tree(documents(spark, list(enumerate(texts))))
    assert sum(sizes) < sum(map(len, texts))


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "A\xa0b"),
        (1, None),
        (2, " \n"),
        (3, "É é"),
        (3, "É é"),
        (4, "x " * 600_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    tree = grow_suffix_tree(docs_df)
    assert (tree.n_tokens, tree.n_distinct) == (600_011, 5)
    scores = collect_sorted_rows(
        score_texts(docs_df, tree).selectExpr("doc_id", "n_tokens", "score < 0")
    )
    assert scores == [
        (row[0], n, True) for row, n in zip(rows, [2, 1, 1, 3, 3, 600_001])
    ]


def test_handles_empty_tables(spark):
    tree = grow_suffix_tree(documents(spark, []))
    assert collect_sorted_rows(score_texts(documents(spark, [(1, "a b")]), tree)) == [
        (1, 3, 0, 0, 0, 0)
    ]
    assert score_texts(documents(spark, []), tree).isEmpty()


def test_query_matches_sql_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    scores_df = materialize(queries.suffix_tree_scores(spark, sample_dir))
    held_out_ids = [
        n
        for (n,) in collect_sorted_rows(scores_df, "doc_id")
        if crc32(str(n).encode()) % 7 == 2
    ]
    sql = f"WITH held_out_ids AS (SELECT unnest({held_out_ids})) FROM ({load_statement('unigram_scores')})"
    assert_same_rows(
        scores_df.drop("score", "mean_context"), run_duckdb(sql, sample_dir)
    )
    baseline_score, model_score = (
        scores_df.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert baseline_score < model_score < 0
