"""Predict missing destinations for flights that cleaning would otherwise drop.

Several signals each propose a candidate airport: the aircraft's last position and heading, the
origin of its next flight, and the most frequent destination of similar flights. Each signal's
confidence is estimated from the training flights, and the candidate with the lowest combined error
probability is selected.
"""

from datetime import datetime
from math import pi

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    max_by,
    pmod,
    radians,
    struct,
    to_json,
    when,
)

from skytally.functions.geo import (
    AIRPORT_POINT,
    POSITION,
    bearing,
    great_circle_km,
    has_valid_position,
    is_valid_coordinate,
)
from skytally.functions.time import timestamp_literal, minutes_between
from skytally.operators.sequence import with_next_row
from skytally.operators.sightings import aggregate_legs, sightings
from skytally.operators.spatial import (
    CELL,
    build_earth_axes,
    in_own_cell,
    in_reachable_cells,
)
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import keeps_only_result, materialize
from skytally.schemas import DESTINATION, ORIGIN, ROUTE

_CODE_COLUMNS = ("registration", "airline_icao", "flight_number", *ROUTE)
_LAST_POSITION_COLUMNS = (*POSITION, "heading", "on_ground")

# Flights that match on these keys tend to share a destination. The empty key matches every flight.
_FALLBACK_GROUP_KEYS = (
    (ORIGIN, "flight_number"),
    (ORIGIN, "airline_icao"),
    (ORIGIN,),
    (),
)

# Search range around an aircraft on the ground, and ahead of an airborne one, which may fly for up
# to one more capture interval.
_GROUND_SEARCH_KM = 20
_AIR_SEARCH_KM = 400
_MAX_TURN_RADIANS = 0.5

# Weight of along-track distance relative to cross-track distance for airborne aircraft.
_AHEAD_WEIGHT = 0.05


@keeps_only_result
def backtest(
    flights: DataFrame, airports: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict the destination of every flight that has an origin and is not in the training set.

    Training flights have a destination and were last seen before ``train_before``. All other
    destinations are withheld from the model and only returned alongside the prediction.
    """
    last_position = max_by(
        struct(*_LAST_POSITION_COLUMNS), when(has_valid_position(), col("snapshot_ts"))
    )
    training_label = when(
        col("last_seen") < timestamp_literal(train_before), col(DESTINATION)
    )
    legs = materialize(
        aggregate_legs(
            sightings(flights, *_CODE_COLUMNS, *_LAST_POSITION_COLUMNS),
            _CODE_COLUMNS,
            last_position.alias("fix"),
        ).select(
            "id",
            "first_seen",
            "last_seen",
            *_CODE_COLUMNS,
            "fix.*",
            training_label.alias("taught"),
        )
    )
    test_legs = legs.filter(f"taught IS NULL AND {ORIGIN} IS NOT NULL")
    actuals = test_legs.select(
        "id", ORIGIN, col(DESTINATION).alias("actual_destination")
    )
    model_input = legs.drop(DESTINATION)
    if model_input.dropna(subset=["taught", ORIGIN]).isEmpty():
        return actuals.withColumn("predicted_destination", lit(None).cast("string"))

    observed = _predict_from_last_position(model_input, airports).unionByName(
        _predict_from_next_origin(model_input, airports)
    )
    candidates = _calibrate_candidates(observed).unionByName(
        _most_frequent_destinations(model_input), allowMissingColumns=True
    )
    # Observed signals have independent errors, but the fallback groups overlap, so only the
    # strongest group is used.
    log_error_prob = expr(
        "nvl(sum(log1p(-trust)), 0) + nvl(log1p(-max(share)), 0) AS log_doubt"
    )
    predictions = (
        candidates.groupBy("id", "candidate")
        .agg(log_error_prob)
        .groupBy("id")
        .agg(
            expr(
                "min_by(candidate, struct(log_doubt, candidate)) AS predicted_destination"
            )
        )
    )
    return actuals.join(predictions, "id", "left")


def _predict_from_last_position(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Predict the airport that best fits the last position and heading, bucketed by miss distance."""

    def join_nearby_airports(aircraft: DataFrame, radius_km: float) -> DataFrame:
        aircraft_cells = in_own_cell(
            aircraft.filter(is_valid_coordinate()),
            build_earth_axes(POSITION, radius_km, radius_km),
        )
        valid_airports = airports.filter(is_valid_coordinate(AIRPORT_POINT))
        airport_cells = in_reachable_cells(
            valid_airports, build_earth_axes(AIRPORT_POINT, radius_km, radius_km)
        )
        return aircraft_cells.join(broadcast_if_small(airport_cells), CELL).filter(
            f"iata_code != {ORIGIN}"
        )

    turn_angle = F.abs(
        pmod(radians("heading") - bearing(POSITION, AIRPORT_POINT) + pi, 2 * pi) - pi
    )
    on_ground = join_nearby_airports(
        legs.filter("NOT on_ground <=> 0"), _GROUND_SEARCH_KM
    )
    airborne = join_nearby_airports(legs.filter("on_ground = 0"), _AIR_SEARCH_KM)
    return (
        airborne.filter(turn_angle < _MAX_TURN_RADIANS)
        .withColumn("weight", turn_angle + _AHEAD_WEIGHT)
        .unionByName(on_ground.withColumn("weight", lit(1.0)))
        .withColumn("miss", great_circle_km(POSITION, AIRPORT_POINT) * col("weight"))
        .groupBy("id", "taught")
        .agg(F.min(struct("miss", "iata_code")).alias("best"))
        .selectExpr(
            "id",
            "taught",
            "best.iata_code AS candidate",
            "'position' AS clue",
            "floor(log2(1 + best.miss)) AS grade",
        )
    )


def _predict_from_next_origin(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Use the origin of the aircraft's next flight as the candidate, bucketed by the gap in hours."""
    leg_times = legs.select(
        "id", "taught", "registration", "first_seen", "last_seen", ORIGIN
    )
    legs_with_next = with_next_row(
        leg_times.dropna(subset=["registration", ORIGIN]),
        key="registration",
        time="first_seen",
        tie_break="id",
        values=["first_seen", ORIGIN],
    )
    gap_hours = minutes_between("last_seen", "next.first_seen") / 60
    known_airports = broadcast_if_small(airports.selectExpr("iata_code AS candidate"))
    return (
        legs_with_next.filter(f"next.{ORIGIN} != {ORIGIN}")
        .select(
            "id",
            "taught",
            col(f"next.{ORIGIN}").alias("candidate"),
            lit("next flight").alias("clue"),
            when(gap_hours >= 0, floor(log2(1 + gap_hours)))
            .otherwise(-1)
            .alias("grade"),
        )
        .join(known_airports, "candidate", "semi")
    )


def _calibrate_candidates(candidates: DataFrame) -> DataFrame:
    """Score unlabelled candidates by the smoothed training accuracy of their signal and bucket."""
    candidates = materialize(candidates)
    hit_rate = expr("(count_if(candidate = taught) + 1) / (count(*) + 2) AS trust")
    confidence = materialize(
        candidates.filter("taught IS NOT NULL").groupBy("clue", "grade").agg(hit_rate)
    )
    scored = candidates.filter("taught IS NULL").join(
        broadcast_if_small(confidence), ["clue", "grade"]
    )
    return scored.select("id", "candidate", "trust")


def _most_frequent_destinations(legs: DataFrame) -> DataFrame:
    """Predict each fallback group's most frequent training destination, with its discounted share."""
    group_keys = [
        struct(lit(level), *columns)
        for level, columns in enumerate(_FALLBACK_GROUP_KEYS)
    ]
    keyed_legs = legs.dropna(subset=[ORIGIN]).select(
        "id", "taught", explode(array(*map(to_json, group_keys))).alias("habit")
    )
    top_destinations = materialize(
        keyed_legs.filter("taught IS NOT NULL")
        .groupBy("habit", "taught")
        .agg(count("*").alias("n"))
        .groupBy("habit")
        .agg(
            expr("min_by(taught, struct(-n, taught)) AS candidate"),
            expr("max(n) / (sum(n) + 1) AS share"),
        )
    )
    matched = keyed_legs.filter("taught IS NULL").join(
        broadcast_if_small(top_destinations), "habit"
    )
    return matched.select("id", "candidate", "share")
