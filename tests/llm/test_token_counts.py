import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from skytally.llm import queries
from skytally.llm.token_counts import ATTRIBUTION_RULES, count_tokens, concat_fields
from tests.llm.corpus import documents, table, with_conflicting_columns
from tests.support import collect_sorted_rows

SECTIONED_DOCS_SCHEMA = "doc_id long, text string, parts array<struct<name: string, start: long, end: long>>"


def token_spans(encoding, text):
    byte_to_char_index = [n for n, char in enumerate(text) for _ in char.encode()]
    offset = 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        yield range(
            byte_to_char_index[offset], byte_to_char_index[offset + len(token) - 1] + 1
        )
        offset += len(token)


def reference_token_counts(spans, section, rule):
    overlap_ratios = [sum(n in section for n in span) / len(span) for span in spans]
    get_anchor_index = {
        "first": lambda n: 0,
        "middle": lambda n: (n - 1) // 2,
        "last": lambda n: -1,
    }.get(rule)
    n_tokens = (
        sum(span[get_anchor_index(len(span))] in section for span in spans)
        if get_anchor_index
        else sum(overlap_ratios)
    )
    return (
        pytest.approx(n_tokens),
        overlap_ratios.count(1),
        sum(0 < ratio < 1 for ratio in overlap_ratios),
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_token_counts_for_random_sections_match_reference(
    spark, tokenizer, independent_encoding, rule
):
    rng, rows, expected = random.Random(1), [], []
    for doc_id in range(40):
        text = "".join(
            rng.choices([" information", " é", "🙂", "鬱", "\n", "  ", "12"], k=12)
        )
        sections = [("s", rng.randint(-3, 40), rng.randint(0, 60)) for _ in range(6)]
        rows.append((doc_id, text, sections))
        spans = list(token_spans(independent_encoding, text))
        for n, (_, start, end) in enumerate(sections):
            counts = reference_token_counts(spans, range(start, end), rule)
            expected.append((doc_id, n, *counts, len(spans)))
    counts_df = count_tokens(
        table(spark, SECTIONED_DOCS_SCHEMA, rows), tokenizer, col("parts"), rule
    )
    assert collect_sorted_rows(counts_df.drop("section", "start", "end")) == expected


def test_token_spanning_two_fields_is_counted_once(spark, tokenizer):
    docs_df = table(
        spark,
        "doc_id int, a string, b string, c string",
        [(1, " inform", None, "ation")],
    )
    text, sections = concat_fields(["a", "b", "c"], separator="")
    counts_df = count_tokens(docs_df.withColumn("text", text), tokenizer, sections)
    actual = collect_sorted_rows(counts_df, "section", "n_tokens", "n_crossing")
    assert actual == [("a", 1, 1), ("b", 0, 0), ("c", 0, 1)]


def test_handles_edge_case_rows(spark, tokenizer):
    long_row = (3, " a" * 700_000, [("all", 0, 10**9)])
    malformed_row = (2, "a b", [None, ("s", None, 2), ("s", 0, None)])
    rows = [
        (None, None, [("s", 0, 5)]),
        (1, "a b", None),
        (1, "a b", []),
        malformed_row,
        long_row,
    ]
    docs_df = with_conflicting_columns(table(spark, SECTIONED_DOCS_SCHEMA, rows))
    counts_df = count_tokens(docs_df, tokenizer, col("parts"))
    assert collect_sorted_rows(
        counts_df, "doc_id", "section_no", "n_tokens", "doc_tokens"
    ) == [
        (None, 0, 0, 0),
        *[(1, None, 0, 2)] * 2,
        *[(2, n, 0, 2) for n in range(3)],
        (3, 0, 700_000, 700_000),
    ]
    assert count_tokens(documents(spark, []), tokenizer).isEmpty()


def test_line_token_counts_sum_to_document_total(
    spark, sample_dir, independent_encoding
):
    lines_df = queries.tokens_per_line(spark, sample_dir)
    totals_df = lines_df.groupBy("doc_id").agg(
        F.sum("n_tokens"), count("*"), F.max("end")
    )
    docs = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(totals_df) == [
        (
            doc_id,
            len(independent_encoding.encode_ordinary(text)),
            text.count("\n") + 1,
            len(text),
        )
        for doc_id, text in docs
    ]
