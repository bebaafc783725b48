"""Byte-level BPE encoding and decoding with a two-tier lookup.

A regex splits each text into pre-tokens. Those that are complete vocabulary entries are looked up
in batches with a minimal perfect hash. The rest are merged from single bytes, lowest rank first,
using a heap over a linked list, which takes O(n log n) for a pre-token of any length. Encoding and
decoding are narrow transformations: nothing is shuffled, and only the vocabulary is broadcast.
"""

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skytally.llm.batches import (
    hash_bytes,
    concat_utf8,
    nested,
    lengths_to_offsets,
    share,
    iter_text_slices,
    text_udf,
)
from skytally.llm.memo import ArrowCache
from skytally.llm.perfect_hash import PerfectHash
from skytally.llm.rows import text_or_empty

# GPT-2 style pre-tokenization: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast, so larger files are rejected. Published vocabularies are under 5 MB.
MAX_VOCABULARY_BYTES = 64 << 20

# Text is encoded in slices of this size. Larger slices contain more repeated words.
ENCODED_BYTES = 2 << 20
_IDS_PER_DECODE = 1 << 20

_WHITESPACE_LAST_BYTES = [
    chr(code_point).encode()[-1]
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]


class Tokenizer:
    """Byte-level BPE tokenizer. A token's id is also its merge rank; lower ranks merge first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

        token_hashes = hash_bytes(list(ranks))
        self.perfect_hash = PerfectHash(token_hashes)
        self.id_of_slot = np.empty(len(ranks), np.int32)
        self.id_of_slot[self.perfect_hash.slots(token_hashes)] = list(ranks.values())
        self._words = ArrowCache()
        self._pieces = ArrowCache()

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a local rank file with one base64-encoded token and its rank per line."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to be sent to every executor")
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offset of each text within it.

        The default pattern never matches across a word and the space after it. Texts are split
        there first, so the regex only runs on words missing from the worker's cache.
        """
        content, offsets = concat_utf8(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self.pattern.pattern == SPLIT_PATTERN:
            spaces = np.flatnonzero(content == ord(" "))
            is_boundary[spaces] = ~np.isin(content[spaces - 1], _WHITESPACE_LAST_BYTES)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        ids = self._words.apply(self._encode_words, words)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it is null or contains an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(nested(tokens, offsets), b""), None
        )

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Merge adjacent pairs by lowest rank, leftmost first, until no pair forms a token."""
        get_rank, size = self.ranks.get, len(piece)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if next_pos[start] != middle or next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
            prev_start = prev_pos[start]
            next_end = next_pos[end]
            if (
                prev_start >= 0
                and (rank := get_rank(piece[prev_start:end])) is not None
            ):
                heappush(heap, (rank, prev_start, start, end))
            if (
                next_end <= size
                and (rank := get_rank(piece[start:next_end])) is not None
            ):
                heappush(heap, (rank, start, end, next_end))

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_pos[start]]))
            start = next_pos[start]
        return tuple(ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        matches = list(map(self.pattern.findall, words.to_numpy(zero_copy_only=False)))
        pieces = pa.array(list(chain.from_iterable(matches)), pa.binary())
        ids = self._pieces.apply(self._encode_pieces, pieces)
        return nested(
            ids.flatten(),
            ids.offsets.to_numpy()[lengths_to_offsets(list(map(len, matches)))],
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        candidate_ids = self.id_of_slot[
            self.perfect_hash.slots(hash_bytes(piece_bytes))
        ]
        is_token = pc.equal(self.tokens.take(candidate_ids), pieces).to_numpy(
            zero_copy_only=False
        )
        ids = [
            (candidate_id,) if hit else self.merge(piece)
            for piece, candidate_id, hit in zip(
                piece_bytes, candidate_ids.tolist(), is_token.tolist()
            )
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def encode(
    df: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each full text, without special tokens.

    Null or empty text yields an empty list. All rows, including duplicates, and all columns are
    preserved, except that an existing ``output_col`` is overwritten.
    """
    broadcast_tokenizer = share(df.sparkSession, tokenizer)

    @text_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, ENCODED_BYTES):
            yield nested(*broadcast_tokenizer.value.encode(texts))

    # Mark the UDF nondeterministic, or the optimizer re-evaluates it in each downstream expression.
    return df.withColumn(
        output_col, encode_udf.asNondeterministic()(text_or_empty(text_col))
    )


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded bytes of each id list. Partial texts may be invalid UTF-8.

    A list that is null or contains a null or unknown id yields null. All rows and columns are
    preserved, except that an existing ``output_col`` is overwritten.
    """
    broadcast_tokenizer = share(df.sparkSession, tokenizer)

    @text_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            step = max(len(id_lists) * _IDS_PER_DECODE // (len(id_lists.values) + 1), 1)
            for start in range(0, len(id_lists), step):
                yield broadcast_tokenizer.value.decode(id_lists[start : start + step])

    return df.withColumn(output_col, decode_udf(col(ids_col)))


def round_trip(
    df: DataFrame, tokenizer: Tokenizer, output_col: str = "round_trip"
) -> DataFrame:
    """Encode and decode in a single Python UDF, adding a struct of token_ids and decoded.

    Null texts, duplicate rows and other columns are handled as in ``encode``.
    """
    broadcast_tokenizer = share(df.sparkSession, tokenizer)

    @text_udf("struct<token_ids: array<int>, decoded: binary>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, ENCODED_BYTES):
            ids = nested(*broadcast_tokenizer.value.encode(texts))
            fields = [ids, broadcast_tokenizer.value.decode(ids)]
            yield pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

    return df.withColumn(output_col, round_trip_udf(text_or_empty()))
