"""Word shingling, MinHash LSH half-keys, and two exact methods for comparing shingle sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, bit_count, expr, greatest, lit, zip_with

from skytally.llm.batches import (
    combine_hashes,
    splitmix64,
    nested,
    lengths_to_offsets,
    find_run_starts,
    iter_slice_bounds,
    iter_text_slices,
    text_udf,
    hash_words,
)

_PARITY_WORDS = 32
_PARITY_BITS = 64 * _PARITY_WORDS
_FOLDED_WORDS = 8


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching texts whose word shingles reach ``percent`` Jaccard similarity.

    A half-key combines ``hashes_per_half`` minhashes, and each pair of half-keys is the key of one
    LSH table. Enough half-keys are used that a pair exactly at the threshold is missed by all tables
    with probability at most ``miss_rate``. The miss rate is far lower above the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes_per_half: int = 3
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and self.shingle_words > 0 and self.miss_rate > 0
        ):
            raise ValueError(
                "percent must be 1 to 100, and shingle_words and miss_rate positive"
            )

    @property
    def n_halves(self) -> int:
        """Minimum number of half-keys that meets ``miss_rate`` when at least two must match."""
        p_match = (self.percent / 100) ** self.hashes_per_half
        p_mismatch = 1 - p_match
        return next(
            n
            for n in count(2)
            if p_mismatch ** (n - 1) * (p_mismatch + n * p_match) <= self.miss_rate
        )


def sketch(text: Column, config: MinHashConfig) -> Column:
    """Compute a MinHash sketch: a struct of n_shingles, set_digest (128 bits), halves and parity.

    ``parity`` is a bitmap in which each shingle flips one bit; see ``similarity_upper_bound``.
    """
    schema = "struct<n_shingles: long, set_digest: binary, halves: array<long>, parity: array<long>>"

    @text_udf(schema)
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield _build_sketches(_hash_shingles(texts, config.shingle_words), config)

    return sketch_udf(text)


def similarity_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on the Jaccard similarity of two sketches, as a percentage.

    The Hamming distance between the parity bitmaps is a lower bound on the size of the symmetric
    difference (Sandes, Teodoro and Melo, 2020), as is the difference in set sizes.
    """
    parity_xor = zip_with(
        a.parity, b.parity, lambda left, right: left.bitwiseXOR(right)
    )
    hamming_distance = aggregate(
        parity_xor, lit(0), lambda acc, word: acc + bit_count(word)
    )
    return _jaccard_upper_bound(a, b, hamming_distance)


def outline() -> Column:
    """Build the struct used for similarity bounds: n_shingles, parity and XOR-folded parity words."""
    word_exprs = [f"parity[{n}]" for n in range(_PARITY_WORDS)]
    folded_exprs = [
        f"nvl({' ^ '.join(word_exprs[n::_FOLDED_WORDS])}, 0) AS word_{n}"
        for n in range(_FOLDED_WORDS)
    ]
    return expr(f"struct(n_shingles, parity, {', '.join(folded_exprs)})")


def may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Check whether ``similarity_upper_bound`` is at least ``percent``.

    The folded parity words are checked first because they rule out most pairs.
    """
    hamming_distance = sum(
        bit_count(a[f"word_{n}"].bitwiseXOR(b[f"word_{n}"]))
        for n in range(_FOLDED_WORDS)
    )
    return (_jaccard_upper_bound(a, b, hamming_distance) >= percent) & (
        similarity_upper_bound(a, b) >= percent
    )


def _jaccard_upper_bound(a: Column, b: Column, hamming_distance: Column) -> Column:
    min_symmetric_diff = greatest(hamming_distance, F.abs(a.n_shingles - b.n_shingles))
    total_shingles = a.n_shingles + b.n_shingles
    return 200 * total_shingles / (total_shingles + min_symmetric_diff) - 100


def are_similar(a: Column, b: Column, config: MinHashConfig) -> Column:
    """Check whether two texts meet the Jaccard threshold using their full, unhashed shingle sets."""

    def meets_threshold(left_text: bytes, right_text: bytes) -> bool:
        left_set, right_set = [
            _shingles(text, config.shingle_words) for text in (left_text, right_text)
        ]
        n_shared = len(left_set & right_set)
        return (
            100 * n_shared
            >= config.percent * (len(left_set) + len(right_set) - n_shared)
            > 0
        )

    @text_udf("boolean")
    def verify_pairs_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for pairs in batches:
            for bounds in iter_slice_bounds(pairs[0]):
                text_columns = [
                    texts[bounds].cast(pa.binary()).to_pylist() for texts in pairs
                ]
                yield pa.array(map(meets_threshold, *text_columns), pa.bool_())

    return verify_pairs_udf.asNondeterministic()(a, b)


def _shingles(content: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = content.lower().split()
    return set(zip(*[words[start:] for start in range(min(width, len(words)))]))


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one but fewer than ``width`` words is padded to form a single shingle.
    """
    word_hashes, offsets = hash_words(texts)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    n_starts = len(padded) - width + 1
    shingles = padded[:n_starts]
    for step in range(1, width):
        shingles = combine_hashes(shingles, padded[step : step + n_starts])

    shingle_sets = []
    for row, (offset, n_words) in enumerate(
        zip(offsets.tolist(), np.diff(offsets).tolist())
    ):
        start = offset + row * (width - 1)
        hashes = np.sort(
            shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        shingle_sets.append(hashes[find_run_starts(hashes)])
    return shingle_sets


def _build_sketches(shingle_sets: list[np.ndarray], config: MinHashConfig) -> pa.Array:
    sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
    shingles = np.concatenate(shingle_sets)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]

    half_keys = np.zeros((len(shingle_sets), config.n_halves), np.uint64)
    seeds = np.arange(
        1, half_keys.shape[1] * config.hashes_per_half + 1, dtype=np.uint64
    )
    for multipliers in (splitmix64(seeds) | np.uint64(1)).reshape(
        config.hashes_per_half, -1
    ):
        minhashes = [
            np.minimum.reduceat(shingles * factor, starts) for factor in multipliers
        ]
        half_keys[sizes > 0] = combine_hashes(
            half_keys[sizes > 0], np.stack(minhashes, axis=1)
        )

    bit_indices = np.repeat(np.arange(len(shingle_sets)) * _PARITY_BITS, sizes)
    bit_indices += (shingles % np.uint64(_PARITY_BITS)).astype(np.int64)
    parity = np.zeros(len(shingle_sets) * _PARITY_WORDS, np.int64)
    np.bitwise_xor.at(parity, bit_indices >> 6, np.int64(1) << (bit_indices & 63))

    row_offsets = np.arange(len(shingle_sets) + 1)
    fields = {
        "n_shingles": sizes,
        "set_digest": pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets], pa.binary()
        ),
        "halves": nested(
            half_keys.view(np.int64).ravel(), row_offsets * half_keys.shape[1]
        ),
        "parity": nested(parity, row_offsets * _PARITY_WORDS),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
