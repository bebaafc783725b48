"""Aircraft turnaround, fleet utilisation and passenger connection reports built on flight legs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from skytally.functions.time import DAY, HOUR, MINUTE, minutes_between, period_index
from skytally.operators.sequence import with_next_row
from skytally.runtime.scratch import keeps_only_result, materialize
from skytally.schemas import DESTINATION, ORIGIN, ROUTE

# Flights that share this key have the same connections.
_MOVEMENT_KEY = ["airport_iata", "far_end", "airline", "time"]

# Sentinel for a null airline in join keys. Safe because no leg has an empty airline code.
_UNKNOWN_AIRLINE = ""


@keeps_only_result
def aircraft_turnarounds(legs: DataFrame) -> DataFrame:
    """Pair each flight with the same aircraft's next flight and compute the turnaround time.

    A false ``same_airport`` means the feed missed a flight in between.
    """
    flown_legs = legs.dropna(subset=["registration", "first_airborne"])
    outbound_cols = ["id", "first_airborne", ORIGIN]
    return (
        with_next_row(flown_legs, "registration", "first_airborne", "id", outbound_cols)
        .filter("next IS NOT NULL")
        .select(
            "registration",
            col("id").alias("inbound_id"),
            col("next.id").alias("outbound_id"),
            col(DESTINATION).alias("airport_iata"),
            minutes_between("last_airborne", "next.first_airborne").alias(
                "gap_minutes"
            ),
            expr(f"{DESTINATION} = next.{ORIGIN}").alias("same_airport"),
        )
    )


def fleet_utilisation(legs: DataFrame) -> DataFrame:
    """Sum airborne hours per day, airline and aircraft type, counting an aircraft's overlaps once.

    Intervals with the same start are merged first. This limits each aircraft to one interval per
    snapshot of the day, no matter how many flights share its registration.
    """
    fleet_key = ["airline_icao", "aircraft_code"]
    aircraft_day_key = ["day", *fleet_key, "registration"]
    days = sequence(
        period_index("first_airborne", DAY), period_index("last_airborne", DAY)
    )
    day_start = col("day") * DAY
    intervals = (
        legs.dropna(subset=[*fleet_key, "registration"])
        .withColumn("day", explode(days))
        .groupBy(
            *aircraft_day_key,
            greatest(unix_micros("first_airborne"), day_start).alias("up"),
        )
        .agg(F.max(least(unix_micros("last_airborne"), day_start + DAY)).alias("down"))
        .filter("down > up")
    )
    window = Window.partitionBy(*aircraft_day_key).orderBy("up")
    covered_until = F.max("down").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    added_duration = greatest(col("down") - greatest("up", covered_until), lit(0))
    return (
        intervals.withColumn("added", added_duration)
        .groupBy(*aircraft_day_key)
        .agg((F.sum("added") / HOUR).alias("hours"))
        .groupBy(
            date_from_unix_date(col("day").cast("int")).alias("flight_day"), *fleet_key
        )
        .agg(
            count("*").alias("n_aircraft"),
            F.sum("hours").alias("airborne_hours"),
            avg("hours").alias("hours_per_aircraft"),
        )
    )


@keeps_only_result
def connection_opportunities(
    legs: DataFrame, min_wait_minutes: int = 60, max_wait_minutes: int = 240
) -> DataFrame:
    """Count each flight's connections within the layover range, excluding returns to its origin.

    Avoids a pairwise join of arrivals and departures. Both are aggregated by movement key, and
    connections are computed once per arrival key from running totals of the departures.
    """
    required_cols = [*ROUTE, "first_airborne", "last_airborne"]
    valid_legs = materialize(
        legs.dropna(subset=required_cols).select("id", "airline_icao", *required_cols)
    )
    earliest_departure = unix_micros("last_airborne") + min_wait_minutes * MINUTE
    arrivals = _select_movements(valid_legs, DESTINATION, ORIGIN, earliest_departure)
    departures = _select_movements(
        valid_legs, ORIGIN, DESTINATION, unix_micros("first_airborne")
    )
    onward_counts = _count_onward_departures(
        arrivals, departures, (max_wait_minutes - min_wait_minutes) * MINUTE
    )
    return arrivals.join(onward_counts, _MOVEMENT_KEY, "left").select(
        "id", "airport_iata", "n_onward", "n_same_airline"
    )


def _select_movements(
    legs: DataFrame, airport: str, other_airport: str, time: Column
) -> DataFrame:
    airline = coalesce("airline_icao", lit(_UNKNOWN_AIRLINE))
    return legs.select("id", airport, other_airport, airline, time).toDF(
        "id", *_MOVEMENT_KEY
    )


def _count_onward_departures(
    arrivals: DataFrame, departures: DataFrame, span: int
) -> DataFrame:
    """Count eligible departures between ``time`` and ``time + span`` for each arrival key.

    Running totals are partitioned by time bucket to spread hub airports across tasks. A span can
    extend into the next bucket, so departures are also replicated to the preceding bucket.
    """
    bucket = period_index(timestamp_micros("time"), span + 1)
    bucketed_departures = departures.withColumn(
        "slice", explode(array(bucket - 1, bucket))
    )
    counts = (
        arrivals.withColumns({"slice": bucket, "leaves": lit(False)})
        .unionByName(bucketed_departures.withColumn("leaves", lit(True)))
        .groupBy(*_MOVEMENT_KEY, "slice")
        .agg(
            count_if("leaves").alias("n_leaving"),
            expr("any(NOT leaves) AS has_arrivals"),
        )
    )

    def count_departures(*extra_keys: str) -> Column:
        window = Window.partitionBy("airport_iata", "slice", *extra_keys).orderBy(
            "time"
        )
        before_start, up_to_end = [
            F.sum("n_leaving").over(window.rangeBetween(Window.unboundedPreceding, end))
            for end in (-1, span)
        ]
        return up_to_end - coalesce(before_start, lit(0))

    same_airline = count_departures("airline") - count_departures("airline", "far_end")
    return counts.withColumns(
        {
            "n_onward": count_departures() - count_departures("far_end"),
            "n_same_airline": when(col("airline") == _UNKNOWN_AIRLINE, 0).otherwise(
                same_airline
            ),
        }
    ).filter("has_arrivals")
