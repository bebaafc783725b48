"""Detect airport communities (regional markets) by maximising modularity.

Uses the Louvain method (Blondel et al., 2008) with synchronous updates. Nodes move to the
neighbouring community with the highest modularity gain; once gains plateau, the communities become
the nodes of the next level. Edges are undirected, and a self-loop holds a node's internal traffic.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by, struct, when, xxhash64

from skytally.network.graph import add_reverse_edges, send_messages, add_self_loops
from skytally.runtime.scratch import keeps_only_result, materialize

# Some moves are allowed in only one step in three, so one low-gain step does not imply convergence.
_MAX_LOW_GAIN_STEPS = 3


@keeps_only_result
def airport_communities(
    links: DataFrame, resolution: float = 1.0, min_gain: float = 1e-3
) -> DataFrame:
    """Assign each airport to a community, labelled with the community's busiest airport.

    ``inside_share`` is the fraction of the airport's flights that stay within its community. A
    higher ``resolution`` gives smaller communities. A level ends when no node has a better
    community, or when several consecutive steps each improve the best modularity by less than
    ``min_gain``.
    """
    edges = materialize(_sum_edge_weights(add_reverse_edges(add_self_loops(links))))
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    airports = edges.filter("source = target").selectExpr(
        "source AS node", "source AS community"
    )
    level_edges = edges
    while (
        assignments := _find_best_communities(
            level_edges, total_weight, resolution, min_gain
        )
    ) is not None:
        airports = _relabel_nodes(airports, "community", assignments)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(level_edges, "source", assignments), "target", assignments
        )
        level_edges = materialize(_sum_edge_weights(contracted_edges))
    return _summarize_communities(materialize(airports), edges)


def _find_best_communities(
    links: DataFrame, total_weight: int, resolution: float, min_gain: float
) -> DataFrame | None:
    """Return the best assignments found for one level, or ``None`` if singletons score best."""
    strengths = links.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    state = strengths.withColumn("community", col("node"))
    best_state = None
    best_modularity = float("-inf")
    low_gain_steps = 0
    for step in count():
        next_state = materialize(
            _move_nodes(state, links, resolution / total_weight, step)
        )
        raw_modularity, n_unconverged = next_state.selectExpr(
            "nvl(sum(surplus), 0)", "count_if(restless)"
        ).first()
        gain = raw_modularity / total_weight - best_modularity
        if gain > 0:
            best_state = state if step else None
            best_modularity = raw_modularity / total_weight
        low_gain_steps = low_gain_steps + 1 if gain < min_gain else 0
        if low_gain_steps == _MAX_LOW_GAIN_STEPS or not n_unconverged:
            return best_state
        state = next_state.select("node", "strength", "community")


def _move_nodes(
    state: DataFrame, links: DataFrame, scaled_resolution: float, step: int
) -> DataFrame:
    """Run one step of the Louvain local moving phase.

    ``surplus`` is each node's unnormalised contribution to modularity before the move.

    Synchronous updates could swap two nodes indefinitely. A move to a larger community is therefore
    always applied, but a move to a smaller one only for a third of the nodes, resampled each step.
    """
    # A node's strength is its weighted degree, and a community's size is its nodes' total strength.
    # Each candidate pairs a node with its current community or a neighbouring one.
    sizes = state.groupBy("community").agg(F.sum("strength").alias("size"))
    candidates = (
        send_messages(state, links)
        .groupBy("node", "community")
        .agg(
            expr("sum(if(source = node, 0, weight)) AS shared"),
            expr("max(if(source = node, weight, NULL)) AS inner"),
        )
        .join(sizes, "community")
        .join(state.select("node", "strength"), "node")
        .withColumn("is_own", col("inner").isNotNull())
    )
    scaled_strength = col("strength") * lit(scaled_resolution)
    gain = col("shared") - scaled_strength * expr("size - if(is_own, strength, 0)")
    # Break size ties by hash. Ordering by name would only shift labels along a chain of airports.
    sort_key = struct("size", xxhash64("community", lit(step)), "community")
    is_current = col("is_own")
    proposed_moves = candidates.groupBy("node", "strength").agg(
        max_by(sort_key, struct(gain, is_current, sort_key)).alias("wanted"),
        F.max(when(is_current, sort_key)).alias("held"),
        F.max(
            when(is_current, expr("shared + inner") - scaled_strength * col("size"))
        ).alias("surplus"),
    )
    can_move = f"wanted > held OR (held.size > strength AND pmod(xxhash64(node, {step}), 3) = 0)"
    return proposed_moves.selectExpr(
        "node",
        "strength",
        f"if({can_move}, wanted.community, held.community) AS community",
        "surplus",
        "wanted != held AS restless",
    )


def _sum_edge_weights(links: DataFrame) -> DataFrame:
    return links.groupBy("source", "target").agg(expr("nvl(sum(weight), 0) AS weight"))


def _relabel_nodes(df: DataFrame, column: str, assignments: DataFrame) -> DataFrame:
    label_mapping = assignments.selectExpr(f"node AS {column}", "community AS _new")
    return df.join(label_mapping, column).withColumn(column, col("_new")).drop("_new")


def _summarize_communities(airports: DataFrame, links: DataFrame) -> DataFrame:
    traffic = (
        send_messages(airports.withColumnRenamed("community", "far_community"), links)
        .join(airports, "node")
        .groupBy("node", "community")
        .agg(
            F.sum("weight").alias("n_flights"),
            expr(
                "sum(if(community = far_community, weight, 0)) / sum(weight) AS inside_share"
            ),
        )
    )
    community_stats = traffic.groupBy("community").agg(
        min_by("node", struct(-col("n_flights"), "node")).alias("busiest"),
        F.count("*").alias("community_size"),
    )
    return traffic.join(community_stats, "community").selectExpr(
        "node AS airport_iata",
        "busiest AS community",
        "community_size",
        "n_flights",
        "inside_share",
    )
