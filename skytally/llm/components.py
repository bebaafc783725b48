"""Connected components of an edge table, computed by randomised contraction.

Each node is relabelled as the node with the lowest seeded hash within two hops, and the merged
nodes form the next, smaller graph. Stars contract in one iteration and chains in a logarithmic
number. Minima are partially aggregated before the shuffle, so nodes may have any degree.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from skytally.llm.rows import materialize_compact


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Update ``labels`` (node, component) to merge the components connected by ``edges`` (a, b)."""
    for iteration in count():
        canonical_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize_compact(canonical_edges.distinct())
        if edges.isEmpty():
            return materialize_compact(labels) if iteration else labels
        representatives = materialize_compact(_choose_representatives(edges, iteration))
        labels = _relabel(labels, "component", representatives)
        edges = _relabel(_relabel(edges, "a", representatives), "b", representatives)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    adjacency_sql = (
        "array(struct(a, b), struct(b a, a b), struct(a, a b), struct(b a, b))"
    )
    neighbours = edges.selectExpr(f"inline({adjacency_sql})")
    min_hash_node = min_by("winner", xxhash64("winner", lit(seed))).alias("winner")
    one_hop_minima = neighbours.toDF("b", "winner").groupBy("b").agg(min_hash_node)
    return (
        neighbours.join(materialize_compact(one_hop_minima), "b")
        .groupBy("a")
        .agg(min_hash_node)
    )


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    joined = df.join(representatives.toDF(column, "winner"), column, "left")
    return joined.withColumn(column, coalesce("winner", column)).select(*df.columns)
