import pytest
from pyspark.sql.functions import col, xxhash64

from skytally.llm import bloom, queries
from skytally.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from skytally.plain_sql import load_statement
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, run_duckdb, collect_sorted_rows

EDGE_CASE_ROWS = [
    (1, "a b"),
    (2, "a \t\x0bb"),
    (3, "a\r\n\x0cb"),
    (4, "a\xa0b"),
    (5, None),
    (6, ""),
    (None, "c"),
    (7, "c"),
    (8, "d" * 2_000_000),
    (8, "d" * 2_000_000),
]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb(load_statement("exact_duplicates"), sample_dir)
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("filter_words", [1, bloom.MAX_WORDS])
def test_handles_edge_case_rows_regardless_of_bloom_filter_size(spark, filter_words):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_rows(
        exact_duplicates(docs, filter_words).drop("text_sha256")
    ) == [
        (None, 7, 2, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 2, True),
        (8, 8, 2, True),
        (8, 8, 2, True),
    ]
    deduplicated_docs = drop_exact_duplicates(docs, filter_words)
    assert deduplicated_docs.columns == docs.columns
    assert collect_sorted_rows(deduplicated_docs, "doc_id", "row") == [
        (doc_id, "mine") for doc_id in (2, 4, 5, 7, 8)
    ]


def test_handles_empty_input(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark):
    value_expr = (
        "CASE WHEN id < 20000 THEN -1 WHEN id % 20 = 0 THEN id % 20000 ELSE id END"
    )
    keys = spark.range(60_000, numPartitions=7).selectExpr(
        f"xxhash64({value_expr}) AS key"
    )
    is_candidate = bloom.might_contain(
        bloom.build_duplicate_filter(keys), col("key")
    ).cast("int")
    probed_keys = (
        keys.groupBy("key")
        .count()
        .select((col("count") > 1).alias("repeats"), is_candidate)
    )
    hit_rates = dict(probed_keys.groupBy("repeats").avg().collect())
    assert hit_rates[True] == 1 and hit_rates[False] < 0.01


def test_folded_bloom_filter_has_no_false_negatives(spark):
    keys = spark.range(5000).select(xxhash64("id").alias("key"))
    folded_filter = bloom.build_bloom_filter(keys, max_words=512)
    assert len(folded_filter.value.words) == 512
    assert keys.filter(bloom.might_contain(folded_filter, col("key"))).count() == 5000
