"""Route reports: distance, traffic and airline competition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    min_by,
    struct,
    when,
)

from skytally.functions.text import is_known
from skytally.functions.time import utc_day
from skytally.operators.cleaning import (
    filter_distinct_endpoints,
    filter_known_routes,
    routed_flights,
)
from skytally.operators.enrich import (
    has_route_distance,
    with_aircraft,
    with_airports,
    with_distance,
)
from skytally.operators.joins import tiled_join
from skytally.operators.ranking import top_n
from skytally.runtime.scratch import keeps_only_result, materialize
from skytally.schemas import ROUTE


def route_distances(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each route's flight count and distance, using the minimum if airports share a code."""
    routes = (
        routed_flights(flights)
        .groupBy(*ROUTE)
        .agg(count_distinct("id").alias("n_flights"))
    )
    distances = with_distance(with_airports(routes, airports))
    return distances.groupBy(*ROUTE).agg(
        F.max("n_flights").alias("n_flights"), F.min("distance").alias("distance")
    )


def busiest_routes_daily(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` routes by flight count for each day."""
    counts = (
        filter_known_routes(flights)
        .filter("id IS NOT NULL")
        .groupBy(utc_day("snapshot_ts").alias("flight_day"), *ROUTE)
        .agg(count_distinct("id").alias("n_flights"))
    )
    busiest = top_n(
        counts, k, [desc("n_flights"), *ROUTE], ["flight_day"], rank_as="route_rank"
    )
    return busiest.select("flight_day", "route_rank", *ROUTE, "n_flights")


def route_competition(flights: DataFrame) -> DataFrame:
    """Compute the airline count, leader's market share and Herfindahl index per airport pair."""
    volumes = (
        filter_distinct_endpoints(flights)
        .filter(col("id").isNotNull() & is_known("airline_icao"))
        .withColumns({"airport_a": least(*ROUTE), "airport_b": greatest(*ROUTE)})
        .groupBy("airport_a", "airport_b", "airline_icao")
        .agg(count_distinct("id").alias("volume"))
    )
    total = F.sum("volume")
    return volumes.groupBy("airport_a", "airport_b").agg(
        count("*").alias("n_airlines"),
        total.alias("n_flights"),
        min_by("airline_icao", struct(-col("volume"), "airline_icao")).alias(
            "leader_icao"
        ),
        (F.max("volume") / total).alias("leader_share"),
        (F.sum(F.pow("volume", 2)) / F.pow(total, 2)).alias("concentration"),
    )


@keeps_only_result
def airline_network_overlap(flights: DataFrame) -> DataFrame:
    """Compute the shared airport count and Jaccard index for airline pairs with a common airport.

    Flights are first reduced to distinct (airline, airport) rows, so the self-join scales with the
    number of codes rather than traffic volume. Every generated pair appears in the result. Pairs at
    hub airports are spread across tiles and partially aggregated before the shuffle.
    """
    airline_airports = materialize(
        flights.select("airline_icao", explode(array(*ROUTE)).alias("airport"))
        .filter(is_known("airline_icao") & is_known("airport"))
        .distinct()
        .withColumn("n_airports", count("*").over(Window.partitionBy("airline_icao")))
    )
    airline_pairs = tiled_join(
        airline_airports.toDF("airline_a", "airport", "n_a"),
        airline_airports.toDF("airline_b", "airport", "n_b"),
        ["airport"],
    )
    return (
        airline_pairs.filter("airline_a < airline_b")
        .groupBy("airline_a", "airline_b")
        .agg(
            count("*").alias("n_shared"),
            expr("count(*) / (max(n_a + n_b) - count(*))").alias("overlap_ratio"),
        )
    )


def model_range_percentiles(
    flights: DataFrame,
    airports: DataFrame,
    planes: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Compute exact, interpolated route distance percentiles per aircraft model.

    Uses a cumulative histogram with at most one bin per model and airport pair, so the flights of
    a common model are never collected or sorted in a single partition.
    """
    legs = (
        routed_flights(flights)
        .select("id", "aircraft_code", *ROUTE)
        .dropna()
        .distinct()
    )
    histogram = (
        with_aircraft(with_distance(with_airports(legs, airports)), planes)
        .filter(has_route_distance() & col("aircraft_name").isNotNull())
        .groupBy("aircraft_name", col("distance").cast("double").alias("km"))
        .agg(count_distinct("id").alias("n"))
    )
    window = Window.partitionBy("aircraft_name")
    cumulative = histogram.withColumns(
        {
            "n_up_to": F.sum("n").over(window.orderBy("km")),
            "total": F.sum("n").over(window),
        }
    )

    def interpolate_percentile(percent: int) -> Column:
        position = (col("total") - 1) * percent / 100
        lower = F.min(when(col("n_up_to") > floor(position), col("km")))
        upper = F.min(when(col("n_up_to") > ceil(position), col("km")))
        return (lower + (upper - lower) * F.max(position % 1)).alias(f"km_p{percent}")

    return cumulative.groupBy("aircraft_name").agg(
        F.sum("n").alias("n_legs"),
        *map(interpolate_percentile, percentiles),
        F.max("km").alias("km_max"),
    )
