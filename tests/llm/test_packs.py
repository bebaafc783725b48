from collections import Counter
from time import thread_time
from timeit import repeat

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from skytally.llm.batches import lengths_to_offsets
from skytally.llm.grams import TrunkPlacement, Trunk, build_histories
from skytally.llm.packs import SortedGroups, HashIndex, pack, pack_offsets, unpack

BOUNDARY_VALUES = [
    0,
    1,
    0xEFFF,
    0xF000,
    0xFFFF,
    0x10EEFF,
    0x10EF00,
    2**63,
    2**64 - 2,
    2**64 - 1,
]
UINT64_LISTS = strategies.lists(
    strategies.sampled_from(BOUNDARY_VALUES) | strategies.integers(0, 2**64 - 1)
)


@settings(deadline=None, database=None)
@given(strategies.lists(UINT64_LISTS, min_size=1))
def test_pack_round_trip_preserves_row_order(rows):
    packed = pack(
        np.array(sum(rows, []), np.uint64),
        lengths_to_offsets([len(row) for row in rows]),
    )
    rotated, rows = pa.chunked_array([packed[1:], packed[:1]]), rows[1:] + rows[:1]
    assert unpack(rotated).tolist() == sum(rows, [])
    assert np.diff(pack_offsets(rotated)).tolist() == [len(row) for row in rows]


@settings(deadline=None, database=None)
@given(UINT64_LISTS, UINT64_LISTS)
def test_grouping_and_lookup_compare_all_hash_bits(hashes, lookup_keys):
    groups = SortedGroups(np.array(hashes, np.uint64))
    distinct = sorted(set(hashes))
    assert groups.of.tolist() == [distinct.index(value) for value in hashes]
    assert groups.firsts.tolist() == [hashes.index(value) for value in distinct]
    indices = HashIndex(groups.keys).find(np.array(lookup_keys, np.uint64))
    assert indices.tolist() == [
        distinct.index(key) if key in distinct else -1 for key in lookup_keys
    ]


def test_grouping_and_lookup_handle_slot_collisions():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**64, 100_000, np.uint64)
    hashes = rng.choice(pool, 120_000)
    distinct, first_indices, group_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    groups = SortedGroups(hashes)
    assert np.array_equal(groups.firsts, first_indices) and np.array_equal(
        groups.of, group_ids
    )
    expected_indices = np.where(
        np.isin(pool, distinct), np.searchsorted(distinct, pool), -1
    )
    assert np.array_equal(HashIndex(groups.keys).find(pool), expected_indices)


def test_hash_index_stays_fast_for_single_shard_hashes():
    def time_build_and_lookup(hashes):
        assert np.array_equal(HashIndex(hashes).find(hashes), np.arange(len(hashes)))
        return min(
            repeat(lambda: HashIndex(hashes).find(hashes), timer=thread_time, number=3)
        )

    uniform_hashes = np.random.default_rng(2).integers(0, 2**64, 50_000, np.uint64)
    single_shard_hashes = uniform_hashes >> 12  # All fall in the first of 4096 shards.
    assert time_build_and_lookup(single_shard_hashes) < 10 * time_build_and_lookup(
        uniform_hashes
    )


@pytest.mark.parametrize("n_shards", [1, 211, 40_000, 100_000])
@pytest.mark.parametrize("depth", [0, 1, 3])
def test_sharding_preserves_histories_and_colocates_subtrees(depth, n_shards):
    tokens = np.append(np.random.default_rng(3).zipf(1.2, 20_000), [7] * 10_000).astype(
        np.uint64
    )
    columns = build_histories(tokens, np.array([len(tokens)]), depth)
    empty_arrays = [np.empty(0, np.uint64)] * 2
    *_, weights, (shards, columns_by_name) = TrunkPlacement(
        columns, Trunk(empty_arrays, empty_arrays, 1, n_shards)
    ).dealt()

    expanded_columns = [
        np.repeat(column, weights) for column in columns_by_name.values()
    ]
    assert Counter(zip(*expanded_columns)) == Counter(zip(*columns))
    assert weights.max() >= 10_000 - depth
    assert shards.tolist() == sorted(shards) and shards[-1] < n_shards
    shard_keys = columns_by_name.get("back_1", columns_by_name["token"])
    assert len(set(zip(shard_keys, shards))) == len(set(shard_keys))
