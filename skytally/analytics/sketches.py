"""Approximate aggregations using fixed-size sketches that can be merged across partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    date_add,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
    when,
)

from skytally.functions.text import is_known
from skytally.functions.time import utc_day
from skytally.operators.cleaning import filter_known_routes
from skytally.operators.enrich import ORIGIN_CONTINENT, has_route_distance
from skytally.schemas import (
    BINARY,
    DATE,
    DESTINATION,
    LONG,
    ORIGIN,
    ROUTE,
    STRING,
    build_schema,
)
from skytally.storage.tables import DailyTable

FLEET_SUMMARY_SCHEMA = build_schema(
    airline_icao=STRING, flight_day=DATE, n_rows=LONG, aircraft=BINARY
)

# 2^14 HyperLogLog registers: about 8 KB per sketch and a standard error below 1%.
_REGISTER_BITS = 14

# The error of a frequent-items sketch with m counters is at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5

# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def fleet_summary_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table that stores ``fleet_summaries``, partitioned by day."""
    return DailyTable(spark, path, FLEET_SUMMARY_SCHEMA, "flight_day")


def fleet_summaries(flights: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of aircraft registrations per airline and day."""
    return (
        flights.filter(is_known("airline_icao") & is_known("registration"))
        .groupBy("airline_icao", utc_day("snapshot_ts").alias("flight_day"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("registration", _REGISTER_BITS).alias("aircraft"),
        )
    )


def estimate_active_fleet(summaries: DataFrame) -> DataFrame:
    """Estimate each airline's distinct aircraft per day and trailing week from daily sketches."""
    is_same_day = col("age") == 0
    return (
        summaries.withColumn("age", expr("explode(sequence(0, 6))"))
        .groupBy("airline_icao", date_add("flight_day", "age").alias("flight_day"))
        .agg(
            F.max(when(is_same_day, col("n_rows"))).alias("n_rows"),
            F.max(when(is_same_day, hll_sketch_estimate("aircraft"))).alias(
                "aircraft_day"
            ),
            hll_sketch_estimate(hll_union_agg("aircraft")).alias("aircraft_week"),
        )
        .filter("n_rows IS NOT NULL")
    )


def estimate_distance_quantiles(
    enriched: DataFrame,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate route distance quantiles by origin continent, within 1 / ``accuracy`` rank error."""
    km = when(has_route_distance(), col("distance").cast("double"))
    quantiles = percentile_approx(km, [percent / 100 for percent in percents], accuracy)
    return (
        enriched.groupBy(col(ORIGIN_CONTINENT).alias("continent"))
        .agg(count(km).alias("n_rows"), quantiles.alias("distance_km"))
        .filter("n_rows > 0")
        .withColumn("pct", lit(list(percents)))
        .select("continent", "n_rows", inline(arrays_zip("pct", "distance_km")))
        .select("continent", "pct", "n_rows", "distance_km")
    )


def find_frequent_routes(flights: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every route with at least ``share`` of the records, and none below ``share / 2``.

    Counts come from a frequent-items sketch sized for an error of at most ``share / 4``.
    """
    n_counters = int(_FREQUENT_ITEMS_ERROR / (share / 4))
    routes = filter_known_routes(flights).select(
        to_json(array(*ROUTE)).alias("route"),
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    partial_sketches = routes.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(route, {n_counters})").alias("sketch"),
        count("*").alias("n"),
    )
    # Group by an always-true condition so empty input returns no rows instead of raising an error.
    merged = partial_sketches.groupBy(col("n") > 0).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    endpoints = from_json("item", "array<string>")
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {int(2 / share)}))", "n_total"
        )
        .filter(col("count") >= col("n_total") * (share * 3 / 4))
        .select(
            endpoints[0].alias(ORIGIN),
            endpoints[1].alias(DESTINATION),
            col("count").alias("n_estimate"),
            "n_total",
        )
    )
