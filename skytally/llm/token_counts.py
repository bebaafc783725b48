"""Count tokens per document field or section using offset mapping.

Encoding each section separately gives wrong counts, because tokens can cross section boundaries.
Instead, the whole document is encoded once, each token is mapped to its character span, and the
spans are interval-joined to the sections. Tokens are sorted by offset, so the join is a binary search
per section, run in the task that encodes the document. Tokens are never exploded into rows, and no
shuffle is needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, length, lit, posexplode_outer, struct

from skytally.llm.batches import (
    concat_utf8,
    nested,
    lengths_to_offsets,
    share,
    iter_slice_bounds,
    text_udf,
)
from skytally.llm.bpe import ENCODED_BYTES, Tokenizer
from skytally.llm.rows import text_or_empty

# How to attribute a token that crosses a section boundary: to the section containing its first,
# middle or last character, or to each section in proportion to the character overlap.
ATTRIBUTION_RULES = ("first", "middle", "last", "proportional")

_SPAN_SCHEMA = "section: string, start: long, end: long"
_COUNTS_SCHEMA = "n_tokens: double, n_inside: long, n_crossing: long"
_SPAN_NAMES = ["section", "start", "end"]
_COUNT_NAMES = ["n_tokens", "n_inside", "n_crossing"]


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: Column | None = None,
    rule: str = "middle",
) -> DataFrame:
    """Return token counts with one row per document section.

    ``sections`` is an array of (name, start, end), with zero-based code point offsets and an
    exclusive end. Sections may overlap or leave gaps; if they cover the text exactly, ``n_tokens``
    sums to ``doc_tokens``. By default each line, including its line break, is a section: the first
    is named ``lead`` and the rest ``body``. ``n_inside`` counts the tokens fully inside the section,
    ``n_crossing`` counts those partly inside it, and ``n_tokens`` is the total attributed to it
    under ``rule``, one of ``ATTRIBUTION_RULES``.

    Null text is treated as empty. Spans are clipped to the text, and null, empty or reversed spans
    have zero counts. A document without sections yields one row with a null section and zero counts.
    Duplicate rows are counted each time, and doc_id is the only input column returned.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    tokenizer_broadcast = share(docs.sparkSession, tokenizer)
    split_by_line = sections is None

    @text_udf(
        f"struct<doc_tokens: long, sections: array<struct<{_SPAN_SCHEMA}, {_COUNTS_SCHEMA}>>>"
    )
    def count_section_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, input_spans in batches:
            for chunk in iter_slice_bounds(texts, ENCODED_BYTES):
                spans = _lines(texts[chunk]) if split_by_line else input_spans[chunk]
                yield _attribute_tokens(
                    tokenizer_broadcast.value, texts[chunk], spans, rule
                )

    counts = count_section_tokens(
        text_or_empty(), lit(sections).cast(f"array<struct<{_SPAN_SCHEMA}>>")
    )
    return (
        docs.select("doc_id", counts.alias("found"))
        .select("doc_id", "found.doc_tokens", posexplode_outer("found.sections"))
        .selectExpr(
            "doc_id",
            "pos AS section_no",
            *[f"col.{name}" for name in _SPAN_NAMES],
            *[f"nvl(col.{name}, 0) AS {name}" for name in _COUNT_NAMES],
            "doc_tokens",
        )
    )


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field, including its trailing separator."""
    parts = [concat(text_or_empty(name), lit(separator)) for name in fields[:-1]]
    parts.append(text_or_empty(fields[-1]))
    sections, start = [], lit(0)
    for name, part in zip(fields, parts):
        end = start + length(part)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    return concat(*parts), array(*sections)


def _lines(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    row_offsets = lines.offsets.to_numpy()
    line_lengths = pc.utf8_length(lines.flatten()).to_numpy() + 1
    line_lengths[row_offsets[1:] - 1] -= 1
    char_offsets = lengths_to_offsets(line_lengths)
    starts = char_offsets[:-1] - np.repeat(
        char_offsets[row_offsets[:-1]], np.diff(row_offsets)
    )
    fields = [np.where(starts == 0, "lead", "body"), starts, starts + line_lengths]
    return nested(pa.StructArray.from_arrays(fields, _SPAN_NAMES), row_offsets)


def _attribute_tokens(
    tokenizer: Tokenizer, texts: pa.Array, sections: pa.Array, rule: str
) -> pa.Array:
    """Count section tokens for a batch of documents, using offsets into their concatenated text."""
    token_ids, token_offsets = tokenizer.encode(texts)
    token_starts, token_ends = _character_spans(tokenizer, texts, token_ids)

    n_sections = sections.value_lengths().fill_null(0).to_numpy()
    lengths = pc.utf8_length(texts).to_numpy()
    doc_starts = np.repeat(lengths_to_offsets(lengths)[:-1], n_sections)
    doc_lengths = np.repeat(lengths, n_sections)
    _, starts, ends = spans = sections.flatten().flatten()
    starts = np.clip(
        starts.fill_null(np.iinfo(np.int64).max).to_numpy(), 0, doc_lengths
    )
    ends = np.clip(ends.fill_null(0).to_numpy(), starts, doc_lengths)

    counts = _interval_join(
        token_starts, token_ends, doc_starts + starts, doc_starts + ends, rule
    )
    counts = pa.StructArray.from_arrays(spans + counts, _SPAN_NAMES + _COUNT_NAMES)
    return pa.StructArray.from_arrays(
        [
            np.diff(token_offsets).astype(np.int64),
            nested(counts, lengths_to_offsets(n_sections)),
        ],
        ["doc_tokens", "sections"],
    )


def _character_spans(
    tokenizer: Tokenizer, texts: pa.Array, token_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's character span. Spans overlap if tokens split a multi-byte character."""
    cumulative_chars = np.cumsum(concat_utf8(texts)[0] & 0xC0 != 0x80, dtype=np.int32)
    byte_offsets = lengths_to_offsets(
        pc.binary_length(tokenizer.tokens).take(token_ids).to_numpy()
    )
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _interval_join(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> list[np.ndarray]:
    """Return the attributed, fully contained and boundary-crossing token counts per section.

    Tokens in [``first``, ``stop``) overlap a section; those outside the inner range cross a boundary.
    """
    first = np.searchsorted(token_ends, starts, "right")
    stop = np.where(starts < ends, np.searchsorted(token_starts, ends), first)
    inner_first = np.clip(np.searchsorted(token_starts, starts), first, stop)
    inner_stop = np.clip(np.searchsorted(token_ends, ends, "right"), inner_first, stop)
    n_inside = inner_stop - inner_first
    n_crossing = stop - first - n_inside

    section_idx = np.repeat(np.arange(len(starts)), n_crossing)
    token_idx = (
        first[section_idx]
        + np.arange(len(section_idx))
        - lengths_to_offsets(n_crossing)[section_idx]
    )
    token_idx += np.where(
        token_idx >= inner_first[section_idx], n_inside[section_idx], 0
    )
    weights = _attribution_weights(
        token_starts[token_idx],
        token_ends[token_idx],
        starts[section_idx],
        ends[section_idx],
        rule,
    )
    allocated = np.bincount(section_idx, weights, len(starts)).astype(np.float64)
    return [n_inside + allocated, n_inside, n_crossing]


def _attribution_weights(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> np.ndarray:
    if rule == "proportional":
        overlaps = np.minimum(token_ends, ends) - np.maximum(token_starts, starts)
        return overlaps / (token_ends - token_starts)
    anchor_offsets = {
        "first": token_starts,
        "middle": (token_starts + token_ends - 1) // 2,
        "last": token_ends - 1,
    }[rule]
    return (starts <= anchor_offsets) & (anchor_offsets < ends)
