"""Represent the route network as an edge list with ``source`` and ``target`` columns.

The flights are scanned once, and all iterations run on the materialized edges. Each job chains
several iterations, and the state is checkpointed to shared scratch space between jobs, so losing an
executor requires recomputing at most one job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from skytally.operators.cleaning import filter_distinct_endpoints
from skytally.schemas import ROUTE


def build_weighted_edges(flights: DataFrame) -> DataFrame:
    """Build one directed edge per route, with its distinct flight count as ``weight``."""
    valid_flights = filter_distinct_endpoints(flights).filter("id IS NOT NULL")
    return (
        valid_flights.groupBy(*ROUTE)
        .agg(count_distinct("id"))
        .toDF("source", "target", "weight")
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge together with its reverse."""
    attribute_columns = [
        name for name in edges.columns if name not in ("source", "target")
    ]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)",
        *attribute_columns,
    )


def add_self_loops(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate edges and add a self-loop with null attributes to each node.

    A node retains its state by sending it along its self-loop. Each iteration then reads the state
    once instead of twice, so the query plan grows linearly rather than exponentially.
    """
    attribute_columns = [
        name for name in edges.columns if name not in ("source", "target", *by)
    ]
    endpoints_expr = (
        "stack(3, source, target, source, source, target, target) AS (source, target)"
    )
    masked_attributes = {
        name: expr(f"if(source = target, NULL, {name})") for name in attribute_columns
    }
    return (
        edges.selectExpr(*by, endpoints_expr, *attribute_columns)
        .withColumns(masked_attributes)
        .distinct()
    )


def send_messages(
    state: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each edge to its source node's state and rename ``target`` to ``node``."""
    source_state = state.withColumnRenamed("node", "source")
    return edges.join(source_state, [*by, "source"]).withColumnRenamed("target", "node")
