"""KL divergence testing and per-shard subtree construction for the suffix tree."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from skytally.llm.batches import splitmix64
from skytally.llm.grams import NULL_TOKEN, TrunkPlacement, concat_columns
from skytally.llm.packs import UnorderedGroups, hash_pairs, sort_hashes

# Sufficient statistics for the divergence test. Each is summed over a context's "own" tokens:
# those with an explicit probability rather than one backed off from the parent.
EVIDENCE_COLUMNS = ("n_own", "own", "inherited", "divergence")

# Columns for a shard's nodes (numbered after the trunk's) and their own tokens, grouped by node.
NODE_COLUMNS = ("parent", "added", "total", "backoff", "n_own")
OWN_TOKEN_COLUMNS = ("own_token", "own_count")


@dataclass(frozen=True)
class GrowthConfig:
    """Parameters that control which contexts become tree nodes.

    ``max_depth``: maximum context length in words.
    ``min_context_count``: minimum occurrences for a context to be tested.
    ``min_count``: minimum times a token must follow a context to get an explicit probability.
    ``min_gain``: divergence threshold in nats per added probability. A context's count times its
    Kullback-Leibler divergence from its parent must exceed it; chance alone gives about 0.5.
    ``discount``: amount subtracted from each count and reserved for unseen tokens, between 0 and 1.

    By default every context is tested with all its next tokens, so only the divergence test prunes.
    """

    max_depth: int = 3
    min_context_count: int = 1
    min_count: int = 1
    min_gain: float = 2.0
    discount: float = 0.75


class _Level(NamedTuple):
    """Tested contexts of one length, with node IDs starting at ``first``.

    ``owners`` holds the context index of each own token.
    """

    first: int
    nodes: tuple[np.ndarray, ...]
    owners: np.ndarray
    own_tokens: tuple[np.ndarray, np.ndarray]


def compute_evidence(
    context_ids: np.ndarray,
    own_probs: np.ndarray,
    parent_probs: np.ndarray,
    n_contexts: int,
) -> list[np.ndarray]:
    """Compute ``EVIDENCE_COLUMNS`` from own-token probabilities in each context and its parent."""
    ratio = np.divide(
        own_probs, parent_probs, out=np.ones(len(own_probs)), where=own_probs > 0
    )
    terms = None, own_probs, parent_probs, own_probs * np.log(ratio)
    return [np.bincount(context_ids, term, n_contexts) for term in terms]


def divergence_test(
    totals: np.ndarray, evidence: list[np.ndarray], config: GrowthConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each context diverges from its parent, and its backoff weight.

    Tokens without an explicit probability are pooled into one additional outcome.
    """
    n_own, own_mass, parent_mass, divergence = evidence
    with np.errstate(divide="ignore", invalid="ignore"):
        backoff = (1 - own_mass) / (1 - parent_mass)
        gain = totals * (divergence + (1 - own_mass) * np.log(backoff))
    return (gain > config.min_gain * n_own) & (
        totals >= config.min_context_count
    ), backoff


def include_ancestors(selected: np.ndarray, parents: np.ndarray) -> np.ndarray:
    retained = selected.copy()
    frontier = np.flatnonzero(selected)
    while len(frontier):
        frontier = parents[frontier]
        frontier = frontier[~retained[frontier]]
        retained[frontier] = True
    return retained


def grow_subtrees(
    placement: TrunkPlacement,
    weights: np.ndarray,
    token_probs: np.ndarray,
    config: GrowthConfig,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Test every context below the trunk, given each token's probability at its anchor node.

    Returns ``NODE_COLUMNS`` and ``OWN_TOKEN_COLUMNS`` for the divergent contexts and their
    ancestors, plus a depth per hot context: the maximum depth of these subtrees if the context is
    one of those ancestors, otherwise 0.
    """
    trunk = placement.trunk
    node_ids = placement.anchors()
    anchor_length = trunk.lengths[node_ids]
    active = np.empty(0, np.int64)
    n_nodes = trunk.size
    links = [(trunk.parents, trunk.lengths, np.zeros(trunk.size, bool))]
    levels = []
    for length, column in enumerate(placement.columns[1:], 1):
        active = np.append(active, np.flatnonzero(anchor_length == length - 1))
        active = active[column[active] != NULL_TOKEN]
        parents = node_ids[active]
        words = column[active]
        tokens = placement.tokens[active]
        contexts = UnorderedGroups(hash_pairs(parents, words))
        pairs = UnorderedGroups(hash_pairs(contexts.of, tokens))
        counts = pairs.sums(weights[active])
        context_ids = contexts.of[pairs.firsts]
        totals = np.bincount(context_ids, counts)
        discounted_probs = (counts - config.discount) / totals[context_ids]
        own_indices = np.flatnonzero(counts >= config.min_count)
        context_ids = context_ids[own_indices]
        first_indices = pairs.firsts[own_indices]
        evidence = compute_evidence(
            context_ids,
            discounted_probs[own_indices],
            token_probs[active][first_indices],
            len(totals),
        )
        diverges, backoffs = divergence_test(totals, evidence, config)
        parents = parents[contexts.firsts]
        words = words[contexts.firsts]
        links.append((parents, np.full(len(totals), length, np.int16), diverges))
        nodes = parents, words, totals, backoffs.view(np.uint64), evidence[0]
        levels.append(
            _Level(
                n_nodes,
                nodes,
                context_ids,
                (tokens[first_indices], counts[own_indices]),
            )
        )

        node_ids[active], token_probs[active] = (
            n_nodes + contexts.of,
            discounted_probs[pairs.of],
        )
        n_nodes += len(totals)
        if config.min_gain >= 0:
            # Stop expanding contexts that occur once: every child equals its parent, so gain is 0.
            active = active[np.flatnonzero((totals > 1)[contexts.of])]

    parents, lengths, diverges = concat_columns(links)
    retained = include_ancestors(diverges, parents)
    depths = retained[: trunk.size] * lengths[diverges].max(initial=0)
    return _flatten_levels(levels, retained, trunk.size), depths


def _flatten_levels(
    levels: list[_Level], retained: np.ndarray, n_hot: int
) -> dict[str, np.ndarray]:
    """Renumber and flatten retained nodes, clustering equal backoffs and counts for compression."""
    new_ids = np.arange(len(retained), dtype=np.uint64)
    n_nodes = n_hot
    chunks = [[np.empty(0, np.uint64)] * len(NODE_COLUMNS + OWN_TOKEN_COLUMNS)]
    for (
        first_id,
        (parents, words, totals, backoffs, n_own),
        context_ids,
        (tokens, counts),
    ) in levels:
        keep_mask = retained[first_id : first_id + len(parents)]
        nodes, own_indices = np.flatnonzero(keep_mask), np.flatnonzero(
            keep_mask[context_ids]
        )
        nodes = nodes[sort_hashes(splitmix64(backoffs[nodes]))[0]]
        new_ids[first_id + nodes] = n_nodes + np.arange(len(nodes))
        n_nodes += len(nodes)
        clipped_counts = np.minimum(counts[own_indices], 255).view(np.uint64)
        own_indices = own_indices[
            sort_hashes(
                new_ids[first_id + context_ids[own_indices]] << 32
                | clipped_counts << 24
            )[0]
        ]
        node_values = [column[nodes] for column in (words, totals, backoffs, n_own)]
        chunks.append(
            [
                new_ids[parents[nodes]],
                *node_values,
                tokens[own_indices],
                counts[own_indices].view(np.uint64),
            ]
        )
    return dict(zip(NODE_COLUMNS + OWN_TOKEN_COLUMNS, concat_columns(chunks)))
