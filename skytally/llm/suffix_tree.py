"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), trained on a full corpus.

The root predicts a token without context, using add-one smoothed counts. Each child extends the
context one word further back. It is retained only if its next-token distribution differs
significantly from its parent's, or if one of its own children is retained. A node assigns discounted
frequencies to the tokens that follow it and backs off to its parent for all other tokens.

The tree is a distributed table that scales with the corpus and is never held on one machine. All
contexts that end in the same word form a subtree, so every token is shuffled once, keyed by the
preceding word, and each shard counts, tests and prunes all depths together. Only retained nodes are
written.

Hot contexts, which are too frequent for one shard, form the *trunk*. To avoid skew, their tokens are
partitioned by the next word back, and their counts are aggregated in a smaller shuffle keyed by
context and token. Words and pairs are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2, octet_length

from skytally.llm.batches import limit_arrow_batch_size, share
from skytally.llm.grams import (
    NULL_TOKEN,
    TrunkPlacement,
    Trunk,
    TrunkPairs,
    iter_token_blocks,
    concat_columns,
    build_histories,
    history_column_names,
)
from skytally.llm.packs import (
    SortedGroups,
    HashIndex,
    UnorderedGroups,
    pack_by_shard,
    pack,
    packed_schema,
    pack_offsets,
    hash_pairs,
    assign_shards,
    sort_hashes,
    unpack,
)
from skytally.llm.rows import text_or_empty
from skytally.llm.subtrees import (
    EVIDENCE_COLUMNS,
    NODE_COLUMNS,
    OWN_TOKEN_COLUMNS,
    GrowthConfig,
    divergence_test,
    compute_evidence,
    grow_subtrees,
    include_ancestors,
)
from skytally.runtime.parallel import get_shuffle_partitions
from skytally.runtime.scratch import materialize, scratch_scope, shuffles_released

# These sizes affect performance only, not the resulting tree: tokens per block that a task
# partitions, tokens per shard, estimated bytes per token, and the maximum number of words that get
# a short code.
BLOCK_TOKENS = 1 << 20
_SHARD_TOKENS = 1 << 19
_BYTES_PER_TOKEN = 6
HEAD_ROWS = 1_000_000

# How often a word follows the root or a hot context.
COUNT_COLUMNS = ("context", "word", "count")
_PACKED_COUNTS_SCHEMA = f"shard long, {packed_schema(COUNT_COLUMNS)}"
_TRUNK_SUM_COLUMNS = ("context", "depth", "total", *EVIDENCE_COLUMNS)


@dataclass(frozen=True)
class SuffixTree:
    """A trained probabilistic suffix tree.

    ``shards`` holds the packed subtrees and the ``COUNT_COLUMNS`` of the broadcast ``trunk``.
    A node's *backoff* is the weight of its parent's prediction for tokens the node does not store.
    ``hot_backoffs`` holds the backoff of each hot context, or 0 if the context was pruned.
    """

    shards: DataFrame
    trunk: Broadcast
    hot_backoffs: np.ndarray
    n_tokens: int
    n_distinct: int
    depth: int
    discount: float

    @property
    def grams(self) -> DataFrame:
        """The tree as unpacked rows of shard, node, word (encoded), count, parent and backoff.

        A row with a parent and a backoff describes a node and the word it adds to the context. Any
        other row describes a token that follows a node. The root is node 0, and nodes below the
        trunk are numbered per shard.
        """
        trunk_broadcast = self.trunk
        hot_backoffs = self.hot_backoffs
        return self.shards.groupBy("shard").applyInArrow(
            lambda shard: _unpack_shard_rows(
                shard, trunk_broadcast.value, hot_backoffs
            ),
            "shard long, node long, word long, count long, parent long, backoff double",
        )


def grow_suffix_tree(
    docs: DataFrame, config: GrowthConfig = GrowthConfig()
) -> SuffixTree:
    """Train a suffix tree on the full text of every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end-of-text token is appended.
    Null text is treated as empty, and duplicate rows are counted each time. Empty input produces
    a root-only tree with no tokens.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(text_or_empty().alias("text"))
    n_shards = max(
        estimate_tokens(texts) // _SHARD_TOKENS + 1, get_shuffle_partitions(spark)
    )
    hot_fraction = 1 / (4 * n_shards)
    with shuffles_released(spark):
        with scratch_scope():
            counts = materialize(
                _compute_initial_counts(texts, config.max_depth, hot_fraction, n_shards)
            )
            vocabulary, n_tokens, n_distinct = _build_vocabulary(
                counts.filter("context = 0")
            )
            hot_contexts = counts.filter(col("count") > n_tokens * hot_fraction).select(
                "context", "word"
            )
            trunk = Trunk(
                vocabulary,
                _collect_as_numpy(hot_contexts),
                n_tokens + n_distinct + 1,
                n_shards,
            )
        trunk_broadcast = share(spark, trunk)
        shards = materialize(_build_shards(texts, trunk_broadcast, config))
    hot_backoffs, depth = _prune_trunk(shards, trunk, config)
    return SuffixTree(
        shards.drop("sums"),
        trunk_broadcast,
        hot_backoffs,
        n_tokens,
        n_distinct,
        depth,
        config.discount,
    )


def estimate_tokens(texts: DataFrame) -> int:
    return (
        texts.agg(F.sum(octet_length("text") + _BYTES_PER_TOKEN)).first()[0] or 0
    ) // _BYTES_PER_TOKEN


def _compute_initial_counts(
    texts: DataFrame, depth: int, hot_fraction: float, n_shards: int
) -> DataFrame:
    """Count every word (under context 0) and the longer contexts that may be hot.

    A block emits a longer context only if it accounts for more than ``hot_fraction`` of the block's
    tokens, so the total undercounts by at most that fraction of the corpus. That is accurate enough
    to decide how a context is partitioned.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens, n_tokens in iter_token_blocks(batches, BLOCK_TOKENS):
            words, counts = np.unique(tokens, return_counts=True)
            partial_counts = [(np.zeros_like(words), words, counts)]
            threshold = hot_fraction * len(tokens)
            _, previous_words, *earlier_words = build_histories(
                tokens, n_tokens, max(depth, 1)
            )
            positions = np.flatnonzero(
                HashIndex(words[counts > threshold]).find(previous_words) >= 0
            )
            parents = hash_pairs(0, previous_words[positions])
            for column in earlier_words:
                words = column[positions]
                contexts = UnorderedGroups(keys := hash_pairs(parents, words))
                counts = contexts.sums()
                is_frequent = (counts > threshold) & (
                    words[contexts.firsts] != NULL_TOKEN
                )
                first_indices = contexts.firsts[is_frequent]
                keep_mask = is_frequent[contexts.of]
                partial_counts.append(
                    (parents[first_indices], words[first_indices], counts[is_frequent])
                )
                positions = positions[keep_mask]
                parents = keys[keep_mask]
            yield from _pack_counts(*concat_columns(partial_counts), n_shards)

    def merge_counts(shard: pa.Table) -> pa.Table:
        context, word, counts = [unpack(shard[name]) for name in COUNT_COLUMNS]
        pairs = SortedGroups(hash_pairs(context, word))
        keys = [column[pairs.firsts].view(np.int64) for column in (context, word)]
        return pa.table([*keys, pairs.sums(counts)], names=COUNT_COLUMNS)

    shards = texts.mapInArrow(compute_partial_counts, _PACKED_COUNTS_SCHEMA).groupBy(
        "shard"
    )
    return shards.applyInArrow(merge_counts, "context long, word long, count long")


def _pack_counts(
    context: np.ndarray, word: np.ndarray, counts: np.ndarray, n_shards: int
) -> list[pa.RecordBatch]:
    order, keys = sort_hashes(hash_pairs(context, word))
    columns = dict(zip(COUNT_COLUMNS, (context[order], word[order], counts[order])))
    return pack_by_shard((assign_shards(keys, n_shards), columns)).to_batches()


def _build_vocabulary(word_counts: DataFrame) -> tuple[list[np.ndarray], int, int]:
    """Return the most frequent words with their counts, and the total and distinct token counts.

    Words are grouped into at most a few hundred frequency buckets. Whole buckets are included,
    most frequent first, as long as they fit within ``HEAD_ROWS``.
    """
    bucket = floor(8 * log2("count"))
    buckets = sorted(
        word_counts.groupBy(bucket).agg(count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    sizes = [size for _, size, _ in buckets]
    included = [
        row[0] for row, total in zip(buckets, accumulate(sizes)) if total <= HEAD_ROWS
    ]
    vocabulary = word_counts.filter(
        bucket >= min(included) if included else lit(False)
    ).select("word", "count")
    return (
        _collect_as_numpy(vocabulary),
        sum(n_tokens for *_, n_tokens in buckets),
        sum(sizes),
    )


def _collect_as_numpy(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy().view(np.uint64) for column in df.toArrow().columns]


def _build_shards(
    texts: DataFrame, trunk: Broadcast, config: GrowthConfig
) -> DataFrame:
    """Shard the tokens, aggregate trunk counts across shards, and build each shard's subtrees."""
    history_names = history_column_names(config.max_depth)

    def partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, n_tokens in iter_token_blocks(batches, BLOCK_TOKENS):
            yield from pack_histories(
                build_histories(trunk.value.codes(tokens), n_tokens, config.max_depth)
            )

    def pack_histories(columns: list[np.ndarray]) -> list[pa.RecordBatch]:
        weights, (shards, named_columns) = TrunkPlacement(columns, trunk.value).dealt()
        return pack_by_shard(
            (shards, {**named_columns, "weight": weights})
        ).to_batches()

    def unpack_shard(shard: pa.Table) -> tuple[TrunkPlacement, TrunkPairs, np.ndarray]:
        placement = TrunkPlacement(
            [unpack(shard[name]) for name in history_names], trunk.value
        )
        weights = unpack(shard["weight"]).astype(float)
        return placement, TrunkPairs(placement, placement.trunk.n_coded), weights

    def emit_local_counts(shard: pa.Table) -> pa.Table:
        _, pairs, weights = unpack_shard(shard)
        columns = pairs.context, pairs.word, pairs.local_counts(weights)
        packed = pack_by_shard((pairs.shards, dict(zip(COUNT_COLUMNS, columns))))
        return packed.append_column("sender", pa.repeat(shard["shard"][0], len(packed)))

    def build_subtrees(shard: pa.Table, totals: pa.Table) -> pa.Table:
        encoded_totals = unpack(totals.sort_by("replier")["reply"]).view(np.int64)
        return _build_shard(
            shard["shard"][0].as_py(), *unpack_shard(shard), encoded_totals, config
        )

    def emit_vocabulary_counts(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.arange(1, trunk.value.n_coded + 1, dtype=np.uint64)
        counts = trunk.value.word_counts[1:]
        yield from _pack_counts(
            np.zeros_like(codes), codes, counts, trunk.value.n_shards
        )

    tokens = texts.mapInArrow(
        partition_tokens, f"shard long, {packed_schema([*history_names, 'weight'])}"
    )
    shards = tokens.groupBy("shard")
    totals = (
        shards.applyInArrow(emit_local_counts, f"{_PACKED_COUNTS_SCHEMA}, sender long")
        .groupBy("shard")
        .applyInArrow(
            _aggregate_trunk_counts,
            f"sender long, replier long, {packed_schema(['reply'])}",
        )
    )
    sums_schema = ", ".join(f"{name}: double" for name in _TRUNK_SUM_COLUMNS)
    subtrees = shards.cogroup(totals.groupBy("sender")).applyInArrow(
        build_subtrees,
        f"{_PACKED_COUNTS_SCHEMA}, {packed_schema(NODE_COLUMNS + OWN_TOKEN_COLUMNS)}, sums array<struct<{sums_schema}>>",
    )
    vocabulary = texts.sparkSession.range(1, numPartitions=1).mapInArrow(
        emit_vocabulary_counts, _PACKED_COUNTS_SCHEMA
    )
    return subtrees.unionByName(vocabulary, allowMissingColumns=True)


def _aggregate_trunk_counts(told: pa.Table) -> pa.Table:
    """Sum the partial counts in ``told`` and return the totals in each sender's original order.

    Each value is twice the pair's total, plus 1 for the sender responsible for storing the pair.
    """
    told = told.sort_by("sender")
    context, word, counts = [unpack(told[name]) for name in COUNT_COLUMNS]
    pairs = UnorderedGroups(hash_pairs(context, word))
    encoded_totals = 2 * pairs.sums(counts)[pairs.of]
    encoded_totals[pairs.firsts] += 1
    packed_totals = pack(encoded_totals, pack_offsets(told["word"]))
    return pa.table(
        {"sender": told["sender"], "replier": told["shard"], "reply": packed_totals}
    )


def _build_shard(
    shard: int,
    placement: TrunkPlacement,
    pairs: TrunkPairs,
    weights: np.ndarray,
    encoded_totals: np.ndarray,
    config: GrowthConfig,
) -> pa.Table:
    """Build a shard's subtrees, the trunk counts it stores, and its partial sums for trunk pruning."""
    trunk = placement.trunk
    counts = encoded_totals >> 1
    keep_mask = encoded_totals & 1 == 1
    pair_probs = pairs.shares(counts, config.discount)
    parent_probs = np.zeros(len(counts))
    token_probs = (pairs.word_counts(counts) + 1) / trunk.n_outcomes
    for positions, pair_indices in pairs.levels[1:]:
        parent_probs[pair_indices], token_probs[positions] = (
            token_probs[positions],
            pair_probs[pair_indices],
        )
    columns, depths = grow_subtrees(placement, weights, token_probs, config)

    is_next_token = (pairs.context > 0) & (pairs.word != NULL_TOKEN)
    totals = np.bincount(
        pairs.context, counts * (keep_mask & is_next_token), trunk.size
    )
    keep_mask &= ~is_next_token | (counts >= config.min_count)
    owned = np.flatnonzero(keep_mask & is_next_token)
    evidence = compute_evidence(
        pairs.context[owned], pair_probs[owned], parent_probs[owned], trunk.size
    )
    seen_contexts = np.flatnonzero(totals + depths)
    fields = [
        field[seen_contexts].astype(float)
        for field in (np.arange(trunk.size), depths, totals, *evidence)
    ]
    columns["sums"] = pa.StructArray.from_arrays(fields, _TRUNK_SUM_COLUMNS)
    trunk_counts = dict(
        zip(
            COUNT_COLUMNS,
            (pairs.context[keep_mask], pairs.word[keep_mask], counts[keep_mask]),
        )
    )
    local_columns = [
        (np.full(len(values), shard), {name: values})
        for name, values in columns.items()
    ]
    return pack_by_shard((pairs.shards[keep_mask], trunk_counts), *local_columns)


def _prune_trunk(
    shards: DataFrame, trunk: Trunk, config: GrowthConfig
) -> tuple[np.ndarray, int]:
    """Return the backoff of each hot context (0 if pruned) and the depth of the whole tree."""
    partial_sums = shards.selectExpr("inline(sums)").groupBy("context")
    stats = partial_sums.agg(
        F.max("depth"), *[F.sum(name) for name in ("total", *EVIDENCE_COLUMNS)]
    ).toArrow()
    contexts, *columns = [column.to_numpy() for column in stats.columns]
    depths, totals, *evidence = [
        np.bincount(contexts.astype(int), c, trunk.size) for c in columns
    ]
    diverges, backoffs = divergence_test(totals, evidence, config)
    is_retained = include_ancestors(diverges | (depths > 0), trunk.parents)
    is_retained[0] = True
    return np.where(is_retained, backoffs, 0), int(
        max(depths.max(), trunk.lengths[is_retained].max())
    )


def _unpack_shard_rows(
    shard: pa.Table, trunk: Trunk, hot_backoffs: np.ndarray
) -> pa.Table:
    columns = [
        unpack(shard[name]).view(np.int64)
        for name in COUNT_COLUMNS + NODE_COLUMNS + OWN_TOKEN_COLUMNS
    ]
    (
        context,
        word,
        counts,
        parents,
        added_words,
        totals,
        backoffs,
        n_own,
        tokens,
        own_counts,
    ) = columns
    node_ids = trunk.size + np.arange(len(parents))
    is_retained = hot_backoffs[context] > 0
    is_node = is_retained & (word == NULL_TOKEN)
    is_token = is_retained & (word != NULL_TOKEN)
    hot_nodes = context[is_node]
    hot_words = trunk.added.view(np.int64)
    parts = [
        [
            hot_nodes,
            hot_words[hot_nodes],
            counts[is_node],
            trunk.parents[hot_nodes],
            hot_backoffs[hot_nodes],
        ],
        [node_ids, added_words, totals, parents, backoffs.view(float)],
        [context[is_token], word[is_token], counts[is_token]],
        [np.repeat(node_ids, n_own), tokens, own_counts],
    ]
    names = "node", "word", "count", "parent", "backoff"
    tables = [pa.table(dict(zip(names, part))) for part in parts]
    rows = pa.concat_tables(tables, promote_options="default")
    return rows.add_column(0, "shard", pa.repeat(shard["shard"][0], len(rows)))
