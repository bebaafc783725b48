import random
from collections import Counter
from dataclasses import replace

import pytest

from skytally.llm import queries
from skytally.llm.line_dedup import LineDedupConfig, drop_repeated_lines, winnow
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words
from tests.support import collect_sorted_rows


def reference_line_dedup(rows, config=LineDedupConfig()):
    """Scan documents in ID order and drop previously seen line spans. Assumes no blank lines."""
    seen = set()
    line_counts = Counter(
        (line.strip(),) for _, text in rows for line in text.split("\n")
    )
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            for stop in range(
                start + 1, min(start + 2 * config.min_lines, len(lines)) + 1
            ):
                span = tuple(line.strip() for line in lines[start:stop])
                n_words = len(" ".join(span).split())
                n_copies = line_counts[span]
                is_frequent = (
                    n_copies >= config.min_copies
                    and n_copies * n_words >= config.min_words
                )
                if (
                    len(span) >= config.min_lines
                    or n_words >= config.min_words
                    or is_frequent
                ):
                    removed.update(range(start, stop) if span in seen else ())
                    seen.add(span)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(removed)


@pytest.mark.parametrize(
    "min_copies", [225, 10**6], ids=["some frequent", "none frequent"]
)
@pytest.mark.parametrize(
    "length", [LineDedupConfig(1, 9), LineDedupConfig(3, 6), LineDedupConfig(5, 100)]
)
def test_matches_reference_on_heavily_duplicated_lines(spark, length, min_copies):
    length = replace(length, min_copies=min_copies)
    rng = random.Random(2)
    lines = [generate_text(n, 1 + n % 4) for n in range(7)]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 25)))) for n in range(120)
    ]
    result = drop_repeated_lines(documents(spark, rows), length)
    assert collect_sorted_rows(result) == list(reference_line_dedup(rows, length))


def test_query_matches_reference(spark, sample_dir):
    docs = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    actual = collect_sorted_rows(queries.lines_deduplicated(spark, sample_dir))
    assert actual == list(reference_line_dedup(docs))


def test_removes_second_occurrence_of_short_two_line_span(spark):
    rows = [
        (1, "one\nread more\nshare"),
        (2, "two\nread more\nshare\nend"),
        (3, "three\nshare"),
    ]
    actual = collect_sorted_rows(drop_repeated_lines(documents(spark, rows)))
    assert actual == [(*rows[0], 0), (2, "two\nend", 2), (*rows[2], 0)]


def test_deduplicates_frequent_lines_and_keeps_duplicates_below_threshold(spark):
    cases = [(10, 5, True), (20, 4, False), (1, 50, True), (1, 49, False)]
    rows, expected = [], []
    for n_words, n_copies, is_frequent in cases:
        line = generate_text((n_words, n_copies), n_words)
        for copy_index in range(n_copies):
            n = len(rows)
            rows.append((n, f"above {n}\n{line}\nbelow {n}"))
            expected.append(
                (n, f"above {n}\nbelow {n}", 1)
                if is_frequent and copy_index
                else (*rows[n], 0)
            )
    assert (
        collect_sorted_rows(drop_repeated_lines(documents(spark, rows).repartition(7)))
        == expected
    )


def test_duplicate_rows_do_not_inflate_line_frequency(spark):
    line = generate_text("line", 20)
    rows = [(1, f"one\n{line}")] * 9 + [(2, f"two\n{line}")]
    assert collect_sorted_rows(drop_repeated_lines(documents(spark, rows))) == [
        (*row, 0) for row in rows
    ]


def test_winnowing_has_expected_fingerprint_density():
    content = "\n".join(words("lines", 5000)).encode()
    # The expected density is 2 / (window size + 1).
    assert len(winnow(content, LineDedupConfig(min_lines=9))) == pytest.approx(
        1000, rel=0.1
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(words("long", 20_000))
    cases = [
        (None, "x\na\nb\nc", "x", 3),
        (1, "a\nb\nc", "a\nb\nc", 0),
        (1, "a\nb\nc", "a\nb\nc", 0),
        (2, "é\n\n a\r\n\nb\r\nc\n\nend\n", "é\n\n\nend\n", 3),
        (3, "a\nb\nc\n", "", 3),
        (4, None, None, 0),
        (5, "", "", 0),
        (6, "\n \n\n\n\n", "\n \n\n\n\n", 0),
        (7, "a\nb\nother", "other", 2),
        (8, f"{long_text}\n{long_text}", long_text, 20_000),
        (9, "a\nanother", "a\nanother", 0),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    result = drop_repeated_lines(docs)
    assert result.columns == docs.columns
    actual = collect_sorted_rows(
        result, "doc_id", "text", "n_lines_removed", "_decision"
    )
    assert actual == [
        (doc_id, text, n_removed, "mine") for doc_id, _, text, n_removed in cases
    ]
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
