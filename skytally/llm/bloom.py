"""Blocked Bloom filters over 64-bit hashes, built by Spark and probed inside tasks.

A key sets four bits of one 64-bit word, one per 16-bit lane, so a probe needs one memory read. The
number of words is a power of two, so a filter can be folded to a smaller size without false
negatives. Folding caps every broadcast filter at ``MAX_WORDS``: additional keys only cause more
false positives, which callers remove with an exact check.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col

from skytally.llm.batches import (
    flatten_lists,
    pack_sorted_shards,
    find_run_starts,
    share,
)
from skytally.runtime.parallel import get_shuffle_partitions
from skytally.runtime.scratch import materialize, scratch_scope

# 64 MB, which gives a false positive rate of about 2% for 50 million keys.
MAX_WORDS = 1 << 23

_QUARTERS = range(4)
_KEYS_PER_WORD = 2
_WORDS_PER_SHARD = 1 << 20
_KEYS_PER_FLUSH = 1 << 20
_KEYS_IN_CACHE = 1 << 15


class BloomFilter:
    def __init__(self, words: np.ndarray):
        self.words = words

    def might_contain(self, keys: np.ndarray) -> np.ndarray:
        found = np.empty(len(keys), bool)
        for start in range(0, len(keys), _KEYS_IN_CACHE):
            chunk = slice(start, start + _KEYS_IN_CACHE)
            masks = _bit_masks(keys[chunk])
            found[chunk] = (
                self.words[_word_indices(keys[chunk], len(self.words))] & masks == masks
            )
        return found


def build_bloom_filter(keys: DataFrame, max_words: int = MAX_WORDS) -> Broadcast:
    """Build and broadcast a ``BloomFilter`` from a materialized column of hashes."""
    mask_expr = " | ".join(
        f"shiftleft(1L, int({16 * n} + (key >>> {4 * n} & 15)))" for n in _QUARTERS
    )
    return _merge_partial_filters(
        keys.toDF("key").selectExpr("key >>> 16 AS word", f"{mask_expr} AS bits"),
        max_words,
    )


def build_duplicate_filter(keys: DataFrame, max_words: int = MAX_WORDS) -> Broadcast:
    """Build and broadcast a ``BloomFilter`` of all duplicate hashes in a materialized column.

    Each task builds two filters: bits set at least once, and bits set at least twice. Both are
    sized at one word per key in the whole table, so they are stored sparsely and merged by shard.
    Only words with a repeated bit in all four lanes are collected to the driver.
    """
    n_words = _next_power_of_two(keys.count())
    n_shards = max(
        get_shuffle_partitions(keys.sparkSession), n_words // _WORDS_PER_SHARD
    )
    words_per_shard = -(-n_words // n_shards)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes in _coalesce_batches(batches):
            masks = _bit_masks(hashes).view(np.int64)
            filters = _merged(
                _word_indices(hashes, n_words), masks, np.zeros_like(masks)
            )
            yield pack_sorted_shards(
                filters.word // words_per_shard, **filters._asdict()
            )

    def find_duplicate_words(shard: pa.Table) -> pa.Table:
        word, _, twice = _merged(
            *[flatten_lists(shard[name])[0] for name in _SparseFilters._fields]
        )
        all_lanes_set = twice.view(np.uint16).reshape(-1, len(_QUARTERS)).all(axis=1)
        return pa.table({"word": word[all_lanes_set], "bits": twice[all_lanes_set]})

    fields_ddl = ", ".join(f"{name} array<long>" for name in _SparseFilters._fields)
    shards = keys.mapInArrow(
        build_partial_filters, f"shard long, {fields_ddl}"
    ).groupBy("shard")
    with scratch_scope():
        words = materialize(
            shards.applyInArrow(find_duplicate_words, "word long, bits long")
        )
        return _merge_partial_filters(words, max_words)


def might_contain(bloom: Broadcast, key: Column) -> Column:
    @arrow_udf("boolean")
    def probe(keys: pa.Array) -> pa.Array:
        return pa.array(bloom.value.might_contain(keys.to_numpy().view(np.uint64)))

    return probe(key)


class _SparseFilters(NamedTuple):
    word: np.ndarray
    once: np.ndarray
    twice: np.ndarray


def _merged(word: np.ndarray, once: np.ndarray, twice: np.ndarray) -> _SparseFilters:
    """Merge entries by word index, adding a bit to ``twice`` if any two entries set it."""
    order = np.argsort(word)
    word = word[order]
    once = once[order]
    twice = twice[order]
    step = 1
    while len(targets := np.flatnonzero(word[:-step] == word[step:])):
        twice[targets] |= twice[targets + step] | (once[targets] & once[targets + step])
        once[targets] |= once[targets + step]
        step *= 2
    starts = find_run_starts(word)
    return _SparseFilters(word[starts], once[starts], twice[starts])


def _merge_partial_filters(entries: DataFrame, max_words: int) -> Broadcast:
    n_words = min(
        _next_power_of_two(entries.count() // _KEYS_PER_WORD),
        _next_power_of_two(max_words),
    )
    folded = entries.groupBy(col("word") % n_words).agg(bit_or("bits")).toArrow()
    words = np.zeros(n_words, np.int64)
    words[folded[0].to_numpy()] = folded[1].to_numpy()
    return share(entries.sparkSession, BloomFilter(words.view(np.uint64)))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(batch[0].to_numpy().view(np.uint64))
        if sum(map(len, buffer)) >= _KEYS_PER_FLUSH:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _word_indices(keys: np.ndarray, n_words: int) -> np.ndarray:
    return (keys.view(np.int64) >> 16) & (n_words - 1)


def _bit_masks(keys: np.ndarray) -> np.ndarray:
    """Return a mask per key. Each of its four lowest nibbles selects one bit in a 16-bit lane."""
    low_bits = keys.astype(np.uint16)
    lane_masks = [np.uint16(1) << ((low_bits >> 4 * n) & 15) for n in _QUARTERS]
    return np.stack(lane_masks, axis=1).view("<u8").ravel()


def _next_power_of_two(n: int) -> int:
    return 1 << max(n - 1, 0).bit_length()
