"""Score flight anomalies against the baseline path, altitude and speed of each route.

Each route is split into stages. A stage's baseline is the median and interquartile range (IQR) over
all flights, both of which are robust to outliers. Baselines for low-traffic routes are shrunk
towards those of routes of similar length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    col,
    count,
    expm1,
    expr,
    floor,
    greatest,
    log1p,
    log2,
    max_by,
    percentile,
    sin,
)

from skytally.functions.geo import (
    EARTH_RADIUS_KM,
    POSITION,
    bearing,
    great_circle_km,
    has_valid_position,
)
from skytally.operators.cleaning import active_flights
from skytally.operators.enrich import (
    DESTINATION_POINT,
    ORIGIN_POINT,
    deduplicate_airports,
    has_route_distance,
    with_airports,
    with_distance,
)
from skytally.operators.sightings import sightings
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import keeps_only_result, materialize
from skytally.schemas import ROUTE


@dataclass(frozen=True)
class _FeatureSpec:
    """A feature's quantization ``step`` and the lower bound on its spread, ``least_spread``."""

    step: float
    least_spread: float


# Units: cross-track distance in km, altitude in feet and speed in knots.
_TRACK_FEATURES = {
    "path": _FeatureSpec(step=1, least_spread=5),
    "altitude": _FeatureSpec(step=100, least_spread=1000),
    "speed": _FeatureSpec(step=1, least_spread=15),
}

# Beyond this many steps, the quantization step doubles each time the value doubles.
_FINE_GRID_STEPS = 2**14

# Climb and descent change quickly, so stages near an airport are short. Cruise stages each cover
# a tenth of the route.
_TERMINAL_KM = 240
_TERMINAL_SEGMENT_KM = 30

# The weight of the similar-route baseline decays by this factor per sighting of a route's stage.
_FALLBACK_PROFILE_WEIGHT = 0.8

_IQR_PER_STDDEV = 1.349


@keeps_only_result
def unusual_tracks(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return anomaly scores for each flight observed airborne on a route of known, nonzero length.

    Deviations are absolute robust z-scores; about 1 is typical. They are averaged over the flight
    on a log scale, so a sustained deviation outweighs a single faulty reading, which appears in
    ``worst_sighting`` instead. ``score`` is the largest deviation and ``reason`` names its feature.
    """
    points = materialize(_build_track_points(flights, airports))
    route_keys = [*ROUTE, "stage"]
    class_keys = ["length_class", "stage"]
    route_profile = _compute_quartile_profile(points, route_keys, "route")
    class_profile = _compute_quartile_profile(points, class_keys, "class")
    deviations = (
        points.join(broadcast_if_small(materialize(route_profile)), route_keys, "left")
        .join(broadcast_if_small(materialize(class_profile)), class_keys, "left")
        .withColumns({feature: _deviation(feature) for feature in _TRACK_FEATURES})
    )
    scored = deviations.groupBy("id").agg(
        *[max_by(column, "snapshot_ts").alias(column) for column in ROUTE],
        count("*").alias("n_sightings"),
        *[
            expm1(avg(log1p(feature))).alias(f"{feature}_deviation")
            for feature in _TRACK_FEATURES
        ],
        F.max(greatest(*_TRACK_FEATURES)).alias("worst_sighting"),
    )
    reasons = [
        expr(f"struct({f}_deviation AS score, '{f}' AS reason)")
        for f in _TRACK_FEATURES
    ]
    return scored.withColumn("main", greatest(*reasons)).select(
        *scored.columns, "main.*"
    )


def _build_track_points(flights: DataFrame, airports: DataFrame) -> DataFrame:
    sightings_df = sightings(
        flights, "on_ground", *ROUTE, *POSITION, "altitude", "ground_speed"
    )
    enriched = with_airports(
        active_flights(sightings_df).filter(has_valid_position()),
        deduplicate_airports(airports),
    )
    valid_sightings = with_distance(enriched).filter(has_route_distance())
    bearing_offset = bearing(ORIGIN_POINT, POSITION) - bearing(
        ORIGIN_POINT, DESTINATION_POINT
    )
    cross_track_km = (
        asin(sin(col("flown") / EARTH_RADIUS_KM) * sin(bearing_offset))
        * EARTH_RADIUS_KM
    )
    stage = expr(f"""CASE WHEN least(flown, to_go) >= {_TERMINAL_KM}
                     THEN 'cruise ' || floor(10 * flown / (flown + to_go))
                 WHEN flown < to_go THEN 'climb ' || floor(flown / {_TERMINAL_SEGMENT_KM})
                 ELSE 'descent ' || floor(to_go / {_TERMINAL_SEGMENT_KM}) END""")
    return valid_sightings.withColumns(
        {
            "flown": great_circle_km(ORIGIN_POINT, POSITION),
            "to_go": great_circle_km(POSITION, DESTINATION_POINT),
        }
    ).select(
        "id",
        "snapshot_ts",
        *ROUTE,
        floor(log2("distance")).alias("length_class"),
        stage.alias("stage"),
        cross_track_km.alias("path"),
        col("altitude").cast("double"),
        col("ground_speed").cast("double").alias("speed"),
    )


def _compute_quartile_profile(
    points: DataFrame, keys: list[str], prefix: str
) -> DataFrame:
    """Compute exact quartiles per group, quantizing values first to bound the histogram size."""
    quartiles = []
    for column, spec in _TRACK_FEATURES.items():
        exponent = (
            f"ceil(log2(greatest(abs({column}) / {spec.step * _FINE_GRID_STEPS}, 1)))"
        )
        step = f"({spec.step} * pow(2, {exponent}))"
        quantized = expr(f"rint({column} / {step}) * {step}")
        quartiles.append(
            percentile(quantized, [0.25, 0.5, 0.75]).alias(f"{prefix}_{column}")
        )
    return points.groupBy(*keys).agg(count("*").alias(f"n_{prefix}"), *quartiles)


def _deviation(feature: str) -> Column:
    route_weight = f"(1 - pow({_FALLBACK_PROFILE_WEIGHT}, n_route))"
    q1, median, q3 = [
        f"(class_{feature}[{q}] + nvl({route_weight} * (route_{feature}[{q}] - class_{feature}[{q}]), 0))"
        for q in range(3)
    ]
    spread = f"({q3} - {q1}) / {_IQR_PER_STDDEV}"
    return expr(
        f"abs({feature} - {median}) / greatest({spread}, {_TRACK_FEATURES[feature].least_spread})"
    )
