"""Build n-gram token histories and route them to the shards of a suffix tree."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from skytally.llm.batches import (
    hash_bytes,
    lengths_to_offsets,
    iter_text_slices,
    hash_words,
)
from skytally.llm.packs import (
    SortedGroups,
    HashIndex,
    ShardPart,
    hash_pairs,
    assign_shards,
    sort_hashes,
)

# Marks the start and end of every text. Words are never empty, so none has this hash.
BOUNDARY_TOKEN = hash_bytes([b""])[0]

# Pads history positions that precede the start boundary of a text.
NULL_TOKEN = np.uint64(0)


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes with a boundary token after each text, and the token count per text."""
    hashes, offsets = hash_words(texts)
    return np.insert(hashes, offsets[1:], BOUNDARY_TOKEN), np.diff(offsets) + 1


def iter_token_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[list[np.ndarray]]:
    """Yield ``tokenize_texts`` output for whole texts, in blocks of about ``block_size`` tokens."""
    parts = []
    for texts in iter_text_slices(batch["text"] for batch in batches):
        parts.append(tokenize_texts(texts))
        if sum(len(tokens) for tokens, _ in parts) >= block_size:
            block, parts = concat_columns(parts), []
            yield block
    if parts:
        yield concat_columns(parts)


def concat_columns(parts: Iterable[Iterable[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*parts)]


def history_column_names(depth: int) -> list[str]:
    return ["token", *[f"back_{lag}" for lag in range(1, depth + 1)]]


def build_histories(
    tokens: np.ndarray, n_tokens: np.ndarray, depth: int
) -> list[np.ndarray]:
    """Return the token column followed by one lagged column for each lag from 1 to ``depth``."""
    columns = [tokens]
    text_starts = lengths_to_offsets(n_tokens)[:-1]
    for lag in range(1, depth + 1):
        columns.append(np.roll(columns[-1], 1))
        if lag > 1:
            columns[-1][text_starts] = NULL_TOKEN
    return columns


class Trunk:
    """Suffix tree metadata shared by all tasks. Affects where counts are stored, not their values.

    The most frequent ``words`` are encoded by rank and all other words by hash. *Hot* contexts
    occur too often to fit in one shard. Each is specified by its parent's key and the word that
    extends the parent. Their ids start at 1; the root has id 0.
    """

    def __init__(
        self,
        words: list[np.ndarray],
        hot_contexts: list[np.ndarray],
        n_outcomes: int,
        n_shards: int,
    ):
        hashes, counts = words
        ranking = np.argsort(counts)[::-1]
        self.words = HashIndex(hashes[ranking])
        self.word_counts = np.append(0, counts[ranking].astype(np.int64))
        self.n_coded = len(hashes)
        self.n_outcomes = n_outcomes
        self.n_shards = n_shards

        parent_keys, added_words = hot_contexts
        self.parents = np.append(
            0, HashIndex(hash_pairs(parent_keys, added_words)).find(parent_keys) + 1
        )
        self.added = np.append(NULL_TOKEN, self.codes(added_words))
        self.keys = hash_pairs(self.parents, self.added)
        self.contexts, self.size = HashIndex(self.keys), len(self.keys)
        self.lengths, ancestors = np.zeros(self.size, np.int16), np.arange(self.size)
        while ancestors.any():
            self.lengths += ancestors > 0
            ancestors = self.parents[ancestors]

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        codes = (self.words.find(hashes) + 1).view(np.uint64)
        rare_positions = np.flatnonzero(codes == 0)
        codes[rare_positions] = np.maximum(hashes[rare_positions], self.n_coded + 1)
        return codes


class TrunkPlacement:
    """Shard routing for encoded ``build_histories`` columns, computed by traversing the trunk.

    For each context length from 1, ``hot`` holds the positions of the tokens whose context is hot
    and the ids of those contexts. A token's *anchor* is its longest hot context. Its ``route`` is
    the key of the context one word longer, so all occurrences in a subtree share a routing key.
    """

    def __init__(self, columns: list[np.ndarray], trunk: Trunk):
        self.columns = columns
        self.tokens = columns[0]
        self.trunk = trunk
        self.route = hash_pairs(0, columns[1] if len(columns) > 1 else self.tokens)
        self.hot = []
        positions = np.empty(0, np.int64)
        context_ids = None
        exhausted_positions = []
        for length, column in enumerate(columns[1:], 1):
            keys = self.route
            if length > 1:
                words = column[positions]
                exhausted_positions.append(positions[words == NULL_TOKEN])
                self.route[positions] = keys = hash_pairs(context_ids, words)
            context_ids = trunk.contexts.find(keys)
            matches = np.flatnonzero(context_ids >= 0)
            positions = positions[matches] if length > 1 else matches
            context_ids = context_ids[matches]
            self.hot.append((positions, context_ids))
        # A fully hot history is in no subtree, so salt its key with the token to spread the load.
        positions = np.concatenate([positions, *exhausted_positions])
        self.route[positions] = hash_pairs(
            self.route[positions], self.tokens[positions]
        )

    def anchors(self) -> np.ndarray:
        anchors = np.zeros(len(self.tokens), np.int64)
        for positions, context_ids in self.hot:
            anchors[positions] = context_ids
        return anchors

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sort indices (by shard, then roughly route) and offsets of equal-history runs.

        Shards are split into as many ranges as fit in 16 bits, which allows a linear-time sort.
        Full histories are compared only where adjacent rows share a fingerprint of range and token.
        """
        n_ranges = self.trunk.n_shards * max((1 << 16) // self.trunk.n_shards, 1)
        range_ids = assign_shards(self.route, n_ranges).astype(
            np.min_scalar_type(n_ranges - 1)
        )
        order = np.argsort(range_ids, kind="stable")
        fingerprints = (range_ids ^ self.tokens.astype(range_ids.dtype)).take(order)
        candidates = np.flatnonzero(fingerprints[1:] == fingerprints[:-1]) + 1
        current = order[candidates]
        previous = order[candidates - 1]
        is_run_start = np.ones(len(order), bool)
        is_run_start[candidates] = np.any(
            [column[current] != column[previous] for column in self.columns], 0
        )
        return order, np.flatnonzero(is_run_start)

    def dealt(self) -> tuple[np.ndarray, ShardPart]:
        """Return the length of each run in ``runs``, along with its shard and history."""
        order, run_starts = self.runs()
        first_positions = order[run_starts]
        names = history_column_names(len(self.columns) - 1)
        histories = {
            name: column.take(first_positions)
            for name, column in zip(names, self.columns)
        }
        shards = assign_shards(self.route.take(first_positions), self.trunk.n_shards)
        return np.diff(run_starts, append=len(order)), (shards, histories)


class TrunkPairs:
    """The distinct (hot ``context``, ``word``) pairs whose counts a block of tokens requires.

    The root is paired only with words outside the top ``n_known``. A pair with ``NULL_TOKEN``
    represents the total count of its context. For each context length from 0, ``levels`` holds the
    relevant token positions and their pair ids.
    """

    def __init__(self, placement: TrunkPlacement, n_known: int):
        self.tokens = placement.tokens
        self.trunk = placement.trunk
        rare_positions = np.flatnonzero(self.tokens > min(n_known, self.trunk.n_coded))
        lookups = [(rare_positions, np.zeros_like(rare_positions)), *placement.hot]
        positions, contexts = concat_columns(lookups)
        distinct_contexts = np.flatnonzero(np.bincount(contexts[len(rare_positions) :]))
        contexts = np.append(contexts, distinct_contexts)
        words = np.append(
            self.tokens[positions], np.full(len(distinct_contexts), NULL_TOKEN)
        )
        pairs = SortedGroups(hash_pairs(contexts, words))
        self.context = contexts[pairs.firsts]
        self.word = words[pairs.firsts]
        self.shards = assign_shards(pairs.keys, self.trunk.n_shards)
        pair_ids_by_level = np.split(
            pairs.of, np.cumsum([len(positions) for positions, _ in lookups])
        )
        self.levels = [
            (positions, pair_ids)
            for (positions, _), pair_ids in zip(lookups, pair_ids_by_level)
        ]

    def local_counts(self, weights: np.ndarray) -> np.ndarray:
        positions, pair_ids = concat_columns(self.levels)
        counts = np.bincount(pair_ids, weights[positions], len(self.word))
        totals = np.bincount(self.context, counts)
        return np.where(self.word == NULL_TOKEN, totals[self.context], counts)

    def word_counts(self, pair_counts: np.ndarray) -> np.ndarray:
        """Return each token's unigram (root) count, given the pair counts."""
        unigram_counts = self.trunk.word_counts[
            np.minimum(self.tokens, self.trunk.n_coded).view(np.int64)
        ]
        rare_positions, pair_ids = self.levels[0]
        unigram_counts[rare_positions] = pair_counts[pair_ids]
        return unigram_counts

    def shares(self, pair_counts: np.ndarray, discount: float) -> np.ndarray:
        """Return each pair's discounted probability given its context, for non-root contexts."""
        totals = np.ones(self.trunk.size)
        is_total = self.word == NULL_TOKEN
        totals[self.context[is_total]] = pair_counts[is_total]
        return (pair_counts - discount) / totals[self.context]
