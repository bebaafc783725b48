"""Deduplicate runs of lines across a corpus using winnowing.

A *window* is a run of ``min_lines`` lines, or a shorter run of at least ``min_words`` words. The
line with the lowest hash in each window is its fingerprint, so identical windows always share a
fingerprint (Schleimer, Wilkerson and Aiken, 2003). Each occurrence of a fingerprint is joined only
to its earliest occurrence, avoiding an all-pairs join, and the match is extended line by line in
both directions. If the earliest occurrence has different neighbouring lines, a second join finds
the earliest one whose neighbours match. Overlapping matches combine into runs of any length.

Boilerplate is often a single short line between lines that differ, so lines are also counted across
the whole corpus, and each frequent line is treated as its own window.

The result is exact: a line is removed if and only if it is in a window that also starts at an
earlier position, either in a document with a smaller doc_id (nulls last) or earlier in the same
document. Comparisons ignore leading and trailing whitespace and skip blank lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from skytally.llm.batches import iter_slice_bounds, iter_text_slices, text_udf
from skytally.llm.rows import document_key, text_or_empty, with_lookup_column
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import keeps_only_result, materialize

_HASHES_TYPE = pa.list_(pa.int64())
_WINDOWS_TYPE = pa.list_(pa.struct([("up", pa.int32()), ("down", pa.int32())]))
_FINGERPRINTS_TYPE = pa.list_(
    pa.struct(
        [
            ("line", pa.int32()),
            ("fingerprint", pa.int64()),
            ("above", _HASHES_TYPE),
            ("below", _HASHES_TYPE),
            ("windows", _WINDOWS_TYPE),
        ]
    )
)
_LINES_TYPE = pa.list_(pa.struct([("hash", pa.int64()), ("n_words", pa.int32())]))
_DIGEST_TYPE = pa.struct([("fingerprints", _FINGERPRINTS_TYPE), ("lines", _LINES_TYPE)])


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for line deduplication.

    A repeated run is removed if it has at least ``min_lines`` lines or ``min_words`` words. Repeats
    of a single line are also removed if it has at least ``min_copies`` copies in the corpus,
    totalling at least ``min_words`` words. Very short lines, which can repeat by chance, therefore
    need more copies.
    """

    min_lines: int = 2
    min_words: int = 50
    min_copies: int = 5


@keeps_only_result
def repeated_runs(
    docs: DataFrame, length: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return the key ``doc`` and the repeated ``runs`` of each document that contains any.

    Each run holds its first and last line as zero-based indices into the non-blank lines.
    """

    @text_udf(from_arrow_type(_DIGEST_TYPE))
    def digest_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            contents = texts.cast(pa.binary()).to_pylist()
            rows = [
                (winnow(content, length), _lines(content, length))
                for content in contents
            ]
            yield pa.array(rows, _DIGEST_TYPE)

    digests_df = docs.select(
        document_key().alias("doc"), digest_udf(text_or_empty()).alias("digest")
    )
    digests_df = materialize(digests_df.select("doc", "digest.*"))
    matches_df = materialize(
        _extend_matches(digests_df.select("doc", inline("fingerprints")))
    )

    def is_matched(window: Column) -> Column:
        return (window.up <= col("up")) & (window.down <= col("down"))

    unmatched_df = matches_df.withColumn(
        "open", explode(F.filter("windows", lambda w: ~is_matched(w)))
    )
    window_key_sql = (
        "fingerprint, open, slice(above, 1, open.up), slice(below, 1, open.down)"
    )
    rekeyed_df = materialize(
        unmatched_df.selectExpr(
            "doc",
            "line",
            f"xxhash64({window_key_sql}) AS fingerprint",
            "above",
            "below",
        )
    )
    run_exprs = ["doc", "struct(line - up AS first, line + down AS last) AS run"]
    runs_df = matches_df.where(exists("windows", is_matched)).selectExpr(*run_exprs)
    runs_df = runs_df.union(_extend_matches(rekeyed_df).selectExpr(*run_exprs))
    runs_df = runs_df.union(
        _find_frequent_lines(digests_df, length).selectExpr(*run_exprs)
    )
    return runs_df.groupBy("doc").agg(sort_array(collect_set("run")).alias("runs"))


def drop_repeated_lines(
    docs: DataFrame,
    length: LineDedupConfig = LineDedupConfig(),
    output: str = "n_lines_removed",
) -> DataFrame:
    """Remove repeated runs from each row's text and add the removed line count as ``output``.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Rows with the
    same doc_id and text count as one document and all get the same result. Other columns pass
    through, but an existing ``output`` column is overwritten.
    """

    @text_udf("struct<text: string, n_lines: long>")
    def remove_runs_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        result_type = pa.struct([("text", pa.string()), ("n_lines", pa.int64())])
        for texts, runs in batches:
            for bounds in iter_slice_bounds(texts):
                rows = zip(
                    texts[bounds].cast(pa.binary()).to_pylist(),
                    runs[bounds].to_pylist(),
                )
                yield pa.array(
                    [_remove_line_runs(*row) if row[1] else (None, 0) for row in rows],
                    result_type,
                )

    joined_df, temp_column = with_lookup_column(
        docs, document_key(), repeated_runs(docs, length)
    )
    # Only send texts that need editing to the Python worker.
    text_to_edit = when(col(temp_column).isNotNull(), text_or_empty())
    joined_df = joined_df.withColumn(
        temp_column, remove_runs_udf.asNondeterministic()(text_to_edit, temp_column)
    )
    return joined_df.withColumns(
        {
            "text": coalesce(col(temp_column).text, "text"),
            output: col(temp_column).n_lines,
        }
    ).drop(temp_column)


def winnow(content: bytes, length: LineDedupConfig) -> list[tuple]:
    """Return each fingerprint with its neighbouring hashes and the windows that selected it."""
    lines = _lines(content, length)
    hashes = [line[0] for line in lines]
    word_counts = [line[1] for line in lines]
    max_offset = length.min_lines - 1

    windows_by_line: dict[int, list[tuple[int, int]]] = {}
    for first in range(len(lines)):
        min_index, n_words = first, 0
        for last in range(first, min(first + length.min_lines, len(lines))):
            min_index = last if hashes[last] <= hashes[min_index] else min_index
            n_words += word_counts[last]
            if last - first == max_offset or n_words >= length.min_words:
                windows_by_line.setdefault(min_index, []).append(
                    (min_index - first, last - min_index)
                )
    return [
        (
            i,
            hashes[i],
            hashes[max(i - max_offset, 0) : i][::-1],
            hashes[i + 1 : i + 1 + max_offset],
            windows,
        )
        for i, windows in windows_by_line.items()
    ]


def _lines(content: bytes, length: LineDedupConfig) -> list[tuple[int, int]]:
    """Return the hash and word count (capped at ``min_words + 1``) of each non-blank line."""
    return [
        (
            xxhash.xxh3_64_intdigest(line) - 2**63,
            len(line.split(None, length.min_words)),
        )
        for line in filter(None, map(bytes.strip, content.split(b"\n")))
    ]


def _find_frequent_lines(digests_df: DataFrame, length: LineDedupConfig) -> DataFrame:
    """Return all but the first occurrence of each frequent line as single-line matches."""
    lines_df = digests_df.selectExpr("doc", "posexplode(lines) AS (line, entry)")
    lines_df = lines_df.select("doc", "line", "entry.*")
    is_frequent = (count("*") >= length.min_copies) & (
        F.sum("n_words") >= length.min_words
    )

    def find_frequent_hashes(positions_df: DataFrame, *agg_exprs: Column) -> DataFrame:
        aggregated_df = positions_df.groupBy("hash").agg(
            is_frequent.alias("is_frequent"), *agg_exprs
        )
        return broadcast_if_small(
            materialize(aggregated_df.where("is_frequent").drop("is_frequent"))
        )

    # Duplicate rows count as one document, so deduplicate the small candidate set and recount.
    candidates_df = materialize(
        lines_df.join(find_frequent_hashes(lines_df), "hash").distinct()
    )
    position = struct("doc", "line")
    occurrences_df = candidates_df.join(
        find_frequent_hashes(candidates_df, F.min(position).alias("earliest")), "hash"
    )
    return occurrences_df.where(position > col("earliest")).selectExpr(
        "doc", "line", "0 AS up", "0 AS down"
    )


def _extend_matches(positions_df: DataFrame) -> DataFrame:
    """Join each later occurrence of a fingerprint to the earliest one and extend the match.

    ``up`` and ``down`` count the consecutive matching lines above and below the fingerprint.
    """
    position = struct("doc", "line", "above", "below")
    agg_exprs = F.min(position).alias("earliest"), count("*").alias("n")
    earliest_df = materialize(
        positions_df.groupBy("fingerprint").agg(*agg_exprs).where("n > 1").drop("n")
    )

    def count_matching_lines(side: str) -> Column:
        is_equal = zip_with(
            side, f"earliest.{side}", lambda a, b: coalesce(a == b, lit(False))
        )
        return (array_position(array_append(is_equal, False), False) - 1).cast("int")

    repeats_df = positions_df.join(earliest_df, "fingerprint").where(
        position > col("earliest")
    )
    return repeats_df.withColumns(
        {"up": count_matching_lines("above"), "down": count_matching_lines("below")}
    ).drop("earliest")


def _remove_line_runs(content: bytes, runs: list[dict]) -> tuple[bytes, int]:
    """Return the text without the given runs, and the number of non-blank lines removed.

    Blank lines inside a run are removed too. If only blank lines remain, the text becomes empty.
    """
    lines = content.split(b"\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    removed_indices = {
        i
        for run in runs
        for i in range(
            nonblank_indices[run["first"]], nonblank_indices[run["last"]] + 1
        )
    }
    n_removed = len(removed_indices.intersection(nonblank_indices))
    remaining_lines = [
        line for index, line in enumerate(lines) if index not in removed_indices
    ]
    return (
        b"\n".join(remaining_lines) if n_removed < len(nonblank_indices) else b""
    ), n_removed
