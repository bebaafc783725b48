"""Score texts against a sharded suffix tree that is too large for a single machine.

Joining every token to the tree would shuffle many times the corpus size. Instead, texts are encoded
and hash-partitioned into blocks. Each block routes every history to the shard that holds its
subtree, and requests each trunk count it needs only once. Responses preserve request order, so they
need no join keys, and the block is then scored in memory. Counts for the most frequent words, which
nearly every block needs, are broadcast instead.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from skytally.llm.batches import lengths_to_offsets, iter_slice_bounds
from skytally.llm.grams import (
    TrunkPlacement,
    Trunk,
    TrunkPairs,
    build_histories,
    history_column_names,
    tokenize_texts,
)
from skytally.llm.packs import (
    HashIndex,
    pack_by_shard,
    pack,
    packed_schema,
    pack_offsets,
    hash_pairs,
    unpack,
)
from skytally.llm.rows import text_or_empty
from skytally.llm.subtrees import NODE_COLUMNS, OWN_TOKEN_COLUMNS
from skytally.llm.suffix_tree import (
    BLOCK_TOKENS,
    COUNT_COLUMNS,
    HEAD_ROWS,
    SuffixTree,
    estimate_tokens,
)
from skytally.runtime.parallel import get_shuffle_partitions
from skytally.runtime.scratch import keeps_only_result, materialize, shuffles_released

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, mean_context double"
)
_RESPONSE_COLUMNS = ("count", "length", "prediction")

# Large inputs are scored in this many passes. Each pass releases its shuffle files before the next.
_TURNS = 3


@keeps_only_result
def score_texts(
    docs: DataFrame, tree: SuffixTree, head_rows: int = HEAD_ROWS
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score, score and mean_context for every row.

    ``score`` is the log10 probability of the whole text, predicting each token from the longest
    suffix of its history that is a tree node. ``base_score`` uses only the root, and
    ``mean_context`` is the mean length of those suffixes. A null or empty text is scored as a single
    end-of-text token. Duplicate rows are scored separately, null doc_ids are preserved, and other
    columns are ignored. ``head_rows`` caps the number of counts read from the broadcast; it affects
    performance but never the scores.
    """
    spark = docs.sparkSession
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    n_blocks = estimate_tokens(texts_df) // BLOCK_TOKENS + 1
    n_passes = min(n_blocks // spark.sparkContext.defaultParallelism + 1, _TURNS)
    n_blocks = max(n_blocks, get_shuffle_partitions(spark))
    keyed_df = texts_df.withColumn("key", xxhash64("doc_id", "text"))
    keyed_df = keyed_df.withColumn("block", pmod("key", lit(n_blocks)))
    pass_dfs = [
        keyed_df.filter(col("block") % n_passes == pass_index)
        for pass_index in range(n_passes)
    ]
    with shuffles_released(spark):
        score_dfs = [
            materialize(_score_texts(pass_df, tree, head_rows)) for pass_df in pass_dfs
        ]
    return reduce(DataFrame.union, score_dfs)


def _score_texts(texts_df: DataFrame, tree: SuffixTree, head_rows: int) -> DataFrame:
    trunk = tree.trunk
    hot_backoffs = tree.hot_backoffs
    depth = tree.depth
    discount = tree.discount
    history_names = history_column_names(depth)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bounds in iter_slice_bounds(batch["text"]):
                tokens, n_tokens = tokenize_texts(batch["text"][bounds])
                codes = pack(trunk.value.codes(tokens), lengths_to_offsets(n_tokens))
                yield batch[bounds].drop_columns("text").append_column("codes", codes)

    def unpack_block(
        rows: pa.Table,
    ) -> tuple[pa.ChunkedArray, np.ndarray, TrunkPlacement]:
        """Unpack a block in key order, as rows arrive unordered but must match request order."""
        rows = rows.sort_by("key")
        n_tokens = np.diff(pack_offsets(rows["codes"]))
        history_columns = build_histories(unpack(rows["codes"]), n_tokens, depth)
        return rows["doc_id"], n_tokens, TrunkPlacement(history_columns, trunk.value)

    def build_requests(rows: pa.Table) -> pa.Table:
        *_, placement = unpack_block(rows)
        pairs = TrunkPairs(placement, head_rows)
        trunk_requests = pairs.shards, {"context": pairs.context, "word": pairs.word}
        requests = pack_by_shard(trunk_requests, placement.dealt()[-1])
        return requests.append_column(
            "block", pa.repeat(rows["block"][0], len(requests))
        )

    def build_responses(requests: pa.Table, shard: pa.Table) -> pa.Table:
        counts = pack(
            _lookup_trunk_counts(requests, shard), pack_offsets(requests["word"])
        )
        history_columns = [unpack(requests[name]) for name in history_names]
        lengths, predictions = _predict_from_subtrees(
            history_columns, shard, trunk.value, discount
        )
        offsets = pack_offsets(requests["token"])
        matched_indices = np.flatnonzero(lengths)
        predictions = pack(
            predictions[matched_indices].view(np.uint64),
            np.searchsorted(matched_indices, offsets),
        )
        packed_columns = dict(
            zip(_RESPONSE_COLUMNS, (counts, pack(lengths, offsets), predictions))
        )
        return pa.table(
            {"block": requests["block"], "shard": requests["shard"], **packed_columns}
        )

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, n_tokens, placement = unpack_block(rows)
        responses = responses.sort_by("shard")
        starts = lengths_to_offsets(n_tokens)[:-1]
        pairs = TrunkPairs(placement, head_rows)
        counts = unpack(responses["count"])
        word_counts = pairs.word_counts(counts)
        probability = (word_counts + 1) / placement.trunk.n_outcomes
        base_score = np.add.reduceat(np.log10(probability), starts)
        lengths = _apply_trunk_predictions(
            probability, pairs, pairs.shares(counts, discount), hot_backoffs
        )
        _apply_subtree_predictions(probability, lengths, placement, responses)
        scores = {
            "n_known": np.add.reduceat(word_counts > 0, starts, dtype=np.int64),
            "base_score": base_score,
            "score": np.add.reduceat(np.log10(probability), starts),
            "mean_context": np.add.reduceat(lengths, starts, dtype=np.int64) / n_tokens,
        }
        return pa.table({"doc_id": doc_ids, "n_tokens": n_tokens, **scores})

    doc_id_field = f"doc_id {texts_df.schema['doc_id'].dataType.simpleString()}"
    encoded_df = texts_df.mapInArrow(
        encode_texts,
        f"{doc_id_field}, key long, block long, {packed_schema(['codes'])}",
    )
    blocks = encoded_df.groupBy("block")
    request_schema = packed_schema(["context", "word", *history_names])
    responses_df = (
        blocks.applyInArrow(build_requests, f"shard long, {request_schema}, block long")
        .groupBy("shard")
        .cogroup(tree.shards.groupBy("shard"))
        .applyInArrow(
            build_responses,
            f"block long, shard long, {packed_schema(_RESPONSE_COLUMNS)}",
        )
    )
    return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
        score_block, f"{doc_id_field}, {_SCORES_SCHEMA}"
    )


def _lookup_trunk_counts(requests: pa.Table, shard: pa.Table) -> np.ndarray:
    """Return the count of each requested (context, word) pair, or 0 if it is not in the tree."""
    context, word, counts = [unpack(shard[name]) for name in COUNT_COLUMNS]
    lookup_keys = hash_pairs(unpack(requests["context"]), unpack(requests["word"]))
    return np.append(counts, np.uint64(0))[
        HashIndex(hash_pairs(context, word)).find(lookup_keys)
    ]


def _predict_from_subtrees(
    history_columns: list[np.ndarray], shard: pa.Table, trunk: Trunk, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context length and prediction of each history's deepest node below the trunk.

    The length is 0 if there is no such node. A positive prediction is the token's probability; a
    negative one is the negated backoff weight to apply to the trunk's prediction.
    """
    parents, edge_tokens, totals, backoffs, n_own_tokens = [
        unpack(shard[name]) for name in NODE_COLUMNS
    ]
    tokens, counts = [unpack(shard[name]) for name in OWN_TOKEN_COLUMNS]
    token_nodes = np.repeat(np.arange(len(parents)), n_own_tokens.view(np.int64))
    node_index = HashIndex(np.append(trunk.keys, hash_pairs(parents, edge_tokens)))
    token_index = HashIndex(hash_pairs(token_nodes, tokens))
    discounted_probs = np.append((counts - discount) / totals[token_nodes], 0)

    active_rows = np.arange(len(history_columns[0]))
    nodes = np.zeros_like(active_rows)
    lengths = np.zeros_like(active_rows)
    predictions = np.full(len(active_rows), -1.0)
    for length, column in enumerate(history_columns[1:], 1):
        nodes = node_index.find(hash_pairs(nodes, column[active_rows]))
        subtree_indices = np.flatnonzero(nodes >= trunk.size)
        subtree_rows = active_rows[subtree_indices]
        subtree_nodes = nodes[subtree_indices] - trunk.size
        token_probs = discounted_probs[
            token_index.find(
                hash_pairs(subtree_nodes, history_columns[0][subtree_rows])
            )
        ]
        predictions[subtree_rows] = np.where(
            token_probs > 0,
            token_probs,
            backoffs.view(float)[subtree_nodes] * predictions[subtree_rows],
        )
        lengths[subtree_rows] = length
        matched_indices = np.flatnonzero(nodes >= 0)
        active_rows = active_rows[matched_indices]
        nodes = nodes[matched_indices]
    return lengths, predictions


def _apply_trunk_predictions(
    probability: np.ndarray,
    pairs: TrunkPairs,
    pair_probs: np.ndarray,
    hot_backoffs: np.ndarray,
) -> np.ndarray:
    """Update ``probability`` in place from hot nodes and return each history's deepest level."""
    lengths = np.zeros(len(probability), np.int16)
    backoffs = hot_backoffs[pairs.context]
    for length, (rows, pair_ids) in enumerate(pairs.levels[1:], 1):
        matched_indices = np.flatnonzero(backoffs[pair_ids] > 0)
        rows = rows[matched_indices]
        pair_ids = pair_ids[matched_indices]
        probability[rows] = np.where(
            pair_probs[pair_ids] > 0,
            pair_probs[pair_ids],
            backoffs[pair_ids] * probability[rows],
        )
        lengths[rows] = length
    return lengths


def _apply_subtree_predictions(
    probability: np.ndarray,
    lengths: np.ndarray,
    placement: TrunkPlacement,
    responses: pa.Table,
) -> None:
    order, starts = placement.runs()
    run_lengths = np.diff(starts, append=len(order))
    match_lengths = unpack(responses["length"])
    predictions = unpack(responses["prediction"]).view(float)
    matched_runs = np.flatnonzero(match_lengths > 0)
    rows = order[np.flatnonzero(np.repeat(match_lengths > 0, run_lengths))]
    predictions = np.repeat(predictions, run_lengths[matched_runs])
    probability[rows] = np.where(
        predictions > 0, predictions, -predictions * probability[rows]
    )
    lengths[rows] = np.repeat(match_lengths[matched_runs], run_lengths[matched_runs])
