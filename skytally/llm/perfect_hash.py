"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho, Dietzfelbinger)."""

from itertools import count

import numpy as np

from skytally.llm.batches import splitmix64, find_run_starts

_KEYS_PER_BUCKET = 2
_SEEDS_PER_TRY = 32


class PerfectHash:
    """Maps n distinct 64-bit keys one-to-one onto slots 0 to n - 1.

    Unknown keys map to an arbitrary slot in the same range.

    Keys are hashed into small buckets, which are processed largest first. Each bucket gets the
    first seed that maps its keys to distinct free slots. Single-key buckets are then assigned the
    remaining slots directly, encoded as ``~slot``.
    """

    def __init__(self, keys: np.ndarray):
        if not 0 < len(keys) == len(np.unique(keys)):
            raise ValueError("a perfect hash needs one or more keys, all different")
        self.size = len(keys)
        self.seeds = np.zeros(self.size // _KEYS_PER_BUCKET + 1, np.int64)

        keys = keys[np.argsort(self._buckets(keys))]
        buckets = self._buckets(keys)
        starts = find_run_starts(buckets)
        sizes = np.diff(starts, append=self.size)
        occupied = np.zeros(self.size, bool)
        for index in np.argsort(-sizes)[: np.count_nonzero(sizes > 1)]:
            start = starts[index]
            self.seeds[buckets[start]] = self._place(
                keys[start : start + sizes[index]], occupied
            )
        self.seeds[buckets[starts[sizes == 1]]] = ~np.flatnonzero(~occupied)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        seeds = self.seeds[self._buckets(keys)]
        return np.where(seeds < 0, ~seeds, self._displaced(keys, seeds))

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(len(self.seeds))).astype(np.int64)

    def _displaced(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (
            splitmix64(keys + seeds.astype(np.uint64)) % np.uint64(self.size)
        ).astype(np.int64)

    def _place(self, keys: np.ndarray, occupied: np.ndarray) -> int:
        for first_seed in count(0, _SEEDS_PER_TRY):
            seeds = np.arange(first_seed, first_seed + _SEEDS_PER_TRY)
            slots = np.sort(self._displaced(keys, seeds[:, None]))
            valid_indices = np.flatnonzero(
                ~occupied[slots].any(1) & np.diff(slots).all(1)
            )
            if len(valid_indices):
                occupied[slots[valid_indices[0]]] = True
                return int(seeds[valid_indices[0]])
