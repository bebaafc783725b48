"""Shortest paths and earliest arrival times from the main hub, using Bellman-Ford relaxation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from skytally.functions.time import MINUTE
from skytally.network.graph import send_messages, add_self_loops
from skytally.runtime.scratch import keeps_only_result, materialize
from skytally.schemas import DESTINATION, ORIGIN, ROUTE

_STEPS_PER_JOB = 5

_MIN_TIME_SENTINEL = -(2**62)


@keeps_only_result
def shortest_paths_from_hub(routes: DataFrame) -> DataFrame:
    """Compute the minimum leg count and distance in km from the hub to each reachable airport.

    The hub is the airport with the most outgoing routes. ``routes`` is the result of
    ``route_distances``. The two minima may come from different paths.
    """
    valid_routes = routes.filter(f"{ORIGIN} != {DESTINATION} AND distance IS NOT NULL")
    edges = valid_routes.select(*ROUTE, col("distance").cast("double"), lit(1))
    return _compute_min_costs_from_hub(
        edges.toDF("source", "target", "km", "weight"),
        at_hub={"min_legs": "0", "min_km": "0D"},
        over_link={"min_legs": "min_legs + 1", "min_km": "min_km + km"},
    )


@keeps_only_result
def earliest_arrival_from_hub(legs: DataFrame, transfer_minutes: int = 60) -> DataFrame:
    """Compute the earliest arrival time from the busiest origin at every other reachable airport.

    Among flights with the same route and departure snapshot, only the first to arrive matters, so
    the edge count is bounded by routes and snapshots rather than by flights.
    """
    transfer_micros = transfer_minutes * MINUTE
    edges = (
        legs.filter(f"{ORIGIN} != {DESTINATION} AND first_airborne IS NOT NULL")
        .groupBy(*ROUTE, unix_micros("first_airborne"))
        .agg(F.min(unix_micros("last_airborne")), count("*"))
    )
    arrivals = _compute_min_costs_from_hub(
        edges.toDF("source", "target", "leaves", "arrives", "weight"),
        at_hub={"arrival": str(_MIN_TIME_SENTINEL)},
        over_link={
            "arrival": f"if(leaves >= arrival + {transfer_micros}, arrives, NULL)"
        },
    )
    return arrivals.filter("airport_iata != hub_iata AND arrival IS NOT NULL").select(
        "hub_iata",
        "airport_iata",
        timestamp_micros("arrival").alias("earliest_arrival"),
    )


def _compute_min_costs_from_hub(
    edges: DataFrame, at_hub: dict[str, str], over_link: dict[str, str]
) -> DataFrame:
    """Relax edges until every airport's costs converge, with no limit on path length.

    The hub is the source with the highest total ``weight``. Both mappings go from a cost name to a
    SQL expression: ``at_hub`` gives its initial value at the hub, and ``over_link`` its value after
    traversing an edge.
    """
    edges = materialize(add_self_loops(edges))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("weight"))
    hub_row = out_weights.orderBy(desc("weight"), "source").first()
    hub = lit(hub_row.source if hub_row else None).cast("string")

    hub_self_loop = edges.filter((col("source") == hub) & (col("target") == hub))
    state = hub_self_loop.selectExpr(
        "source AS node", *[f"{at_hub[cost]} AS {cost}" for cost in at_hub]
    )
    min_costs = {
        cost: f"min(if(source = node, {cost}, {over_link[cost]}))" for cost in over_link
    }
    convergence_checks = [
        f"{min_costs[cost]} <=> min(if(source = node, {cost}, NULL))"
        for cost in min_costs
    ]
    agg_exprs = [expr(f"{min_costs[cost]} AS {cost}") for cost in min_costs]
    agg_exprs.append(expr(f"{' AND '.join(convergence_checks)} AS settled"))
    while True:
        for _ in range(_STEPS_PER_JOB):
            state = send_messages(state, edges).groupBy("node").agg(*agg_exprs)
        state = materialize(state)
        if state.filter("NOT settled").isEmpty():
            return state.select(
                hub.alias("hub_iata"), col("node").alias("airport_iata"), *min_costs
            )
