"""Traffic aggregates by time and location for dashboards.

Window functions run on aggregates: at most one row per airline and day, or continent and snapshot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lag,
    lit,
    max_by,
    rank,
    sequence,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from skytally.functions.geo import POSITION, is_valid_coordinate
from skytally.functions.time import HOUR, utc_day, utc_hour
from skytally.operators.cleaning import active_flights
from skytally.operators.enrich import (
    DESTINATION_CONTINENT,
    ORIGIN_CONTINENT,
    has_route_distance,
)
from skytally.operators.sightings import sightings


def continent_flows(enriched: DataFrame) -> DataFrame:
    """Aggregate traffic between continents, with totals by origin, by destination and overall.

    Rows are pre-aggregated per flight before the cube expands them into four grouping sets.
    """
    dimensions = (ORIGIN_CONTINENT, DESTINATION_CONTINENT)
    km = when(has_route_distance(), col("distance"))
    per_flight = enriched.groupBy(*dimensions, "id").agg(
        count("*").alias("n"), F.sum(km).alias("km"), count(km).alias("n_measured")
    )
    flows = per_flight.cube(*dimensions).agg(
        expr(
            "decode(grouping_id(), 0, 'pair', 1, 'origin', 2, 'destination', 'total') AS kind"
        ),
        F.sum("n").alias("n_rows"),
        count_distinct("id").alias("n_flights"),
        try_divide(F.sum("km"), F.sum("n_measured")).alias("distance_mean"),
    )
    columns = ["kind AS breakdown", *dimensions, "n_rows", "n_flights", "distance_mean"]
    return flows.filter("n_rows > 0").selectExpr(*columns)


def airline_daily_ranking(enriched: DataFrame) -> DataFrame:
    """Rank airlines by daily airborne flights, including their share and previous-day rank."""
    counts = (
        active_flights(enriched)
        .dropna(subset=["id", "airline_name"])
        .groupBy(utc_day("snapshot_ts").alias("flight_day"), "airline_name")
        .agg(count_distinct("id").alias("n_flights"))
    )
    day_window = Window.partitionBy("flight_day")
    airline_window = Window.partitionBy("airline_name").orderBy(unix_date("flight_day"))
    return counts.withColumns(
        {
            "day_share": col("n_flights") / F.sum("n_flights").over(day_window),
            "day_rank": rank().over(day_window.orderBy(desc("n_flights"))),
        }
    ).withColumn(
        "previous_rank", F.max("day_rank").over(airline_window.rangeBetween(-1, -1))
    )


def leader_spells(regional_leaders: DataFrame) -> DataFrame:
    """Collapse per-snapshot ``top_regional_airline`` rows into periods with the same leader.

    A period ends only when a different airline leads; snapshots with a null leader are ignored.
    """
    window = Window.partitionBy("continent").orderBy("snapshot_ts")
    is_new_leader = ~lag("airline_name").over(window).eqNullSafe(col("airline_name"))
    return (
        regional_leaders.filter("airline_name IS NOT NULL")
        .withColumn("took_over", when(is_new_leader, col("snapshot_ts")))
        .withColumn("spell_start", F.max("took_over").over(window))
        .groupBy("continent", "spell_start")
        .agg(
            F.max("snapshot_ts").alias("spell_end"),
            F.max("airline_name").alias("airline_name"),
            count("*").alias("n_snapshots"),
            F.max("number_of_flights").alias("peak_flights"),
        )
    )


def resample_hourly(
    means: DataFrame, valid_hours: int = 2, trailing_hours: int = 24
) -> DataFrame:
    """Resample per-snapshot ``mean_distance_per_continent`` to hourly rows with a trailing mean.

    Each hour is forward-filled from the latest snapshot that is less than ``valid_hours`` old.
    Hours without such a snapshot are omitted rather than imputed.
    """
    shifted_ts = timestamp_micros(unix_micros("snapshot_ts") + (HOUR - 1))
    first_hour = unix_micros(utc_hour(shifted_ts))
    hours = sequence(first_hour, first_hour + (valid_hours - 1) * HOUR, lit(HOUR))
    series = (
        means.withColumn("hour", explode(hours))
        .groupBy("continent", "hour")
        .agg(
            F.max("snapshot_ts").alias("date_heure"),
            max_by("distance_mean", "snapshot_ts").alias("distance_mean"),
        )
    )
    window = Window.partitionBy("continent").orderBy("hour")
    trailing_window = window.rangeBetween(-(trailing_hours - 1) * HOUR, 0)
    return series.select(
        "continent",
        timestamp_micros("hour").alias("hour_ts"),
        "date_heure",
        "distance_mean",
        avg("distance_mean").over(trailing_window).alias("trailing_mean"),
    )


def traffic_density_grid(flights: DataFrame) -> DataFrame:
    """Count airborne sightings and flights per day and one-degree grid cell."""
    observations = sightings(flights, "on_ground", "altitude", *POSITION)
    # Sum as decimal: in floating point, one extreme altitude would round away all other values.
    exact_sum = F.sum(col("altitude").cast("decimal(19)"))
    return (
        active_flights(observations)
        .filter(is_valid_coordinate())
        .groupBy(
            utc_day("snapshot_ts").alias("flight_day"),
            expr("int(least(floor(latitude), 89))").alias("lat_cell"),
            expr("int(if(longitude = 180, -180, floor(longitude)))").alias("lon_cell"),
        )
        .agg(
            count("*").alias("n_sightings"),
            count_distinct("id").alias("n_flights"),
            try_divide(exact_sum.cast("double"), count("altitude")).alias(
                "mean_altitude"
            ),
        )
    )
