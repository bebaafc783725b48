"""Packing of numeric columns into one row per shard, and task-local hash grouping and lookup."""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa

from skytally.llm.batches import nested, find_run_starts

# Values below _DIRECT_LIMIT are encoded in two bytes, the next million in three, the rest in ten.
_DIRECT_LIMIT = 0xF000
_ESCAPE = 0xFFFF
_TIERS = ("short", "low", "whole")

# Odd multipliers: multiplication is invertible, and the product's high bits depend on every bit.
_KEY_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_MULTIPLIER = np.uint64(0xD1342543DE82EF95)

# Number of hashes per lookup block, sized to keep intermediate arrays in the CPU cache.
_CACHE_BLOCK_SIZE = 1 << 15

# Sorted shard IDs and the columns aligned with them.
ShardPart = tuple[np.ndarray, Mapping[str, np.ndarray | pa.Array]]


def packed_schema(names: Iterable[str]) -> str:
    """Return the DDL schema for columns produced by ``pack``."""
    tiers = ", ".join(f"{tier}: binary" for tier in _TIERS)
    return ", ".join(f"{name} struct<{tiers}>" for name in names)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode lists of unsigned integers as binary values, using fewer bytes for small integers."""
    values = values.astype(np.uint64, copy=False)
    short = values.astype(np.uint16)
    large_indices = np.flatnonzero(values >= _DIRECT_LIMIT)
    excess = values[large_indices] - _DIRECT_LIMIT
    short[large_indices] = prefixes = np.minimum(_DIRECT_LIMIT + (excess >> 8), _ESCAPE)
    tiers = [_to_binary_array(short, offsets)]
    for mask, dtype in (
        (prefixes < _ESCAPE, np.uint8),
        (prefixes == _ESCAPE, np.uint64),
    ):
        indices = np.flatnonzero(mask)
        tiers.append(
            _to_binary_array(
                excess[indices].astype(dtype),
                np.searchsorted(large_indices[indices], offsets),
            )
        )
    return pa.StructArray.from_arrays(tiers, _TIERS)


def unpack(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode packed lists into one flat array, treating nulls as empty lists."""
    short, low, whole = [_binary_to_numpy(tier)[0] for tier in packed.flatten()]
    short = short.view(np.uint16)
    values = short.astype(np.uint64)
    if len(low):
        indices = np.flatnonzero((short >= _DIRECT_LIMIT) & (short < _ESCAPE))
        values[indices] = ((values[indices] - _DIRECT_LIMIT) << 8 | low) + _DIRECT_LIMIT
    if len(whole):
        values[np.flatnonzero(short == _ESCAPE)] = whole.view(np.uint64) + _DIRECT_LIMIT
    return values


def pack_offsets(packed: pa.ChunkedArray) -> np.ndarray:
    """Return each list's start offset in the output of ``unpack``, plus the final end offset."""
    return _binary_to_numpy(packed.flatten()[0])[1] // 2


def pack_by_shard(*parts: ShardPart) -> pa.Table:
    """Build one row per shard in any part, packing NumPy columns and nesting Arrow columns."""
    shard_ids = np.unique(
        np.concatenate([shards[find_run_starts(shards)] for shards, _ in parts])
    )
    columns = {"shard": shard_ids}
    for shards, part_columns in parts:
        offsets = np.append(np.searchsorted(shards, shard_ids), len(shards))
        for name, values in part_columns.items():
            columns[name] = (nested if isinstance(values, pa.Array) else pack)(
                values, offsets
            )
    return pa.table(columns)


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so sorted hashes are also sorted by shard."""
    shards = hashes >> 33
    shards *= np.uint64(n_shards)
    shards >>= 31
    return shards.view(np.int64)


def hash_pairs(first: np.ndarray | int, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs whose elements are either small integers or hashes."""
    keys = np.multiply(first, _KEY_MULTIPLIER, dtype=np.uint64, casting="unsafe")
    keys += second
    keys *= _KEY_MULTIPLIER
    return keys


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and the sorted hashes.

    Sorting values is several times faster than ``argsort``, so indices are packed into the low
    bits. A second sort on the nearly sorted result orders the few hashes that differ only there.
    """
    bits = len(hashes).bit_length()
    tagged = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & (1 << bits) - 1).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        exact_order = np.argsort(sorted_hashes, kind="stable")
        return order[exact_order], sorted_hashes[exact_order]
    return order, sorted_hashes


class UnorderedGroups:
    """Groups equal hashes without sorting.

    ``firsts`` holds the first index of each distinct hash, and ``of`` holds each row's group ID.

    Each hash table slot is assigned to the earliest row that maps to it. Rows whose hash matches
    that row's join its group, and the few collisions are retried.
    """

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 1
        positions = np.arange(len(hashes), dtype=np.int32)
        table = np.full(1 << bits, len(hashes), np.int32)
        slots = _hash_to_slots(hashes, bits)
        np.minimum.at(table, slots, positions)
        first_indices = table.take(slots).astype(np.int64)
        pending = np.flatnonzero(hashes.take(first_indices) != hashes)
        while len(pending):
            table[collision_slots := slots[pending]] = len(hashes)
            np.minimum.at(table, collision_slots, positions[pending])
            first_indices[pending] = entries = table.take(collision_slots)
            pending = pending.compress(hashes.take(entries) != hashes[pending])
        self.firsts = np.flatnonzero(first_indices == positions)
        positions[self.firsts] = np.arange(len(self.firsts), dtype=np.int32)
        self.of = positions.take(first_indices).astype(np.int64)

    def sums(self, counts: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.of, counts).astype(np.int64, copy=False)


class SortedGroups(UnorderedGroups):
    """Groups ordered by their hashes (``keys``), independent of the input row order."""

    def __init__(self, hashes: np.ndarray):
        super().__init__(hashes)
        order, self.keys = sort_hashes(hashes[self.firsts])
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        self.firsts, self.of = self.firsts.take(order), ranks.take(self.of)


class HashIndex:
    """Lookup index over distinct hashes. Collisions are chained, earliest entry first."""

    def __init__(self, hashes: np.ndarray):
        self.bits = max(len(hashes).bit_length() + 1, 16)
        self.hashes = np.append(hashes, np.uint64(0))
        self.heads = np.full(1 << self.bits, -1, np.int32)
        self.links = np.full(len(hashes), -1, np.int32)
        pending = np.arange(len(hashes), dtype=np.int32)
        slots = _hash_to_slots(hashes, self.bits)
        while len(pending):
            self.heads[slots] = pending
            entries = self.heads.take(slots)
            collisions = np.flatnonzero(entries != pending)
            pending = pending[collisions]
            slots = slots[collisions]
            self.links.put(pending, entries[collisions])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is not found."""
        result = np.empty(len(keys), np.int64)
        for start in range(0, len(keys), _CACHE_BLOCK_SIZE):
            block = keys[start : start + _CACHE_BLOCK_SIZE]
            indices = result[start : start + _CACHE_BLOCK_SIZE]
            indices[:] = self.heads.take(_hash_to_slots(block, self.bits))
            pending = np.flatnonzero(
                (self.hashes.take(indices, mode="clip") != block) & (indices >= 0)
            )
            while len(pending):
                indices[pending] = next_indices = self.links.take(indices[pending])
                next_hashes = self.hashes.take(next_indices, mode="clip")
                pending = pending.compress(
                    (next_hashes != block[pending]) & (next_indices >= 0)
                )
        return result


def _hash_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to table slots, rehashing because hashes within a shard share their high bits."""
    slots = hashes * _SLOT_MULTIPLIER
    slots >>= 64 - bits
    return slots.view(np.int64)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(values.itemsize * offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _binary_to_numpy(tier: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    if not len(tier):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = pa.concat_arrays(tier.cast(pa.large_binary()).chunks).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(tier) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets
