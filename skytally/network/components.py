"""Find the connected components of each airline's network by randomised contraction.

Each node is relabelled to the nearby node with the lowest hash, and the merged nodes form the next,
smaller graph. The expected number of contractions is logarithmic even for a long chain
(Bögeholz, Brand and Todor, 2020). Using a hash instead of a random number keeps task retries
deterministic, and the hash values do not affect the final result.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from skytally.functions.text import is_known
from skytally.network.graph import add_reverse_edges, send_messages, add_self_loops
from skytally.operators.cleaning import filter_distinct_endpoints
from skytally.runtime.scratch import keeps_only_result, materialize
from skytally.schemas import ROUTE

_AIRLINE = "airline_icao"
_HOPS_PER_CONTRACTION = 4


@keeps_only_result
def airline_network_components(flights: DataFrame) -> DataFrame:
    """Label each airline's airports with the smallest IATA code in their connected component."""
    routes = (
        filter_distinct_endpoints(flights)
        .filter(is_known(_AIRLINE))
        .select(_AIRLINE, *ROUTE)
    )
    edges = _materialize_active_edges(
        add_reverse_edges(routes.distinct().toDF(_AIRLINE, "source", "target"))
    )
    airports = _get_nodes(edges).withColumn("airport_iata", col("node"))
    for seed in count():
        representatives = materialize(_find_local_representatives(edges, seed))
        airports = _relabel_nodes(airports, "node", representatives)
        edges = _materialize_active_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "source", representatives),
                "target",
                representatives,
            )
        )
        if edges.isEmpty():
            break

    components = airports.groupBy(_AIRLINE, "node").agg(
        F.min("airport_iata").alias("component"), F.count("*").alias("component_size")
    )
    return airports.join(components, [_AIRLINE, "node"]).drop("node")


def _materialize_active_edges(edges: DataFrame) -> DataFrame:
    """Materialize edges with self-loops, dropping isolated nodes as they are fully contracted."""
    return materialize(add_self_loops(edges.filter("source != target"), [_AIRLINE]))


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.filter("source = target").selectExpr(_AIRLINE, "source AS node")


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    state = _get_nodes(edges).withColumn("winner", col("node"))
    min_hash_node = min_by("winner", struct(xxhash64("winner", lit(seed)), "winner"))
    for _ in range(_HOPS_PER_CONTRACTION):
        state = (
            send_messages(state, edges, [_AIRLINE])
            .groupBy(_AIRLINE, "node")
            .agg(min_hash_node.alias("winner"))
        )
    return state


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    joined = df.join(
        representatives.withColumnRenamed("node", column), [_AIRLINE, column], "left"
    )
    return joined.withColumn(column, coalesce("winner", column)).drop("winner")
