"""Resample irregular flight tracks to a fixed time step for map playback."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    atan2,
    col,
    degrees,
    expr,
    hypot,
    lead,
    sin,
    timestamp_micros,
    unix_micros,
    when,
)

from skytally.functions.geo import (
    EARTH_RADIUS_KM,
    POSITION,
    cartesian_km,
    great_circle_km,
    has_valid_position,
)
from skytally.functions.time import HOUR, MINUTE
from skytally.operators.sightings import flight_window, sightings

_NEXT_POSITION = ("next_latitude", "next_longitude")


def track_playback(
    flights: DataFrame,
    step_minutes: int = 5,
    max_gap_hours: float = 2,
    max_speed_kmh: float = 1500,
) -> DataFrame:
    """Interpolate each flight's position and altitude at fixed steps between consecutive sightings.

    Position follows the great circle and altitude changes linearly. Gaps that are too long or imply
    an excessive speed are skipped. Frames are generated without an additional shuffle.
    """
    step = step_minutes * MINUTE
    state_cols = ("time", "altitude", *POSITION)
    lead_cols = {
        f"next_{name}": lead(name).over(flight_window()) for name in state_cols
    }
    hours = expr(f"(next_time - time) / {HOUR}")
    segments = (
        sightings(flights, "altitude", *POSITION)
        .filter(has_valid_position())
        .withColumns(
            {"time": unix_micros("snapshot_ts"), "altitude": expr("double(altitude)")}
        )
        .withColumns(lead_cols)
        .withColumn("arc", great_circle_km(POSITION, _NEXT_POSITION) / EARTH_RADIUS_KM)
        .filter(
            (hours <= max_gap_hours)
            & (col("arc") * EARTH_RADIUS_KM <= max_speed_kmh * hours)
        )
        .withColumn("first_frame", expr(f"time + pmod(-time, {step})"))
        .filter("first_frame < next_time")
    )
    frame = expr(f"explode(sequence(first_frame, next_time - 1, {step}))")

    fraction = expr("(frame - time) / (next_time - time)")
    arc = col("arc")
    x, y, z = [
        sin((1 - fraction) * arc) * start + sin(fraction * arc) * end
        for start, end in zip(cartesian_km(POSITION), cartesian_km(_NEXT_POSITION))
    ]
    interpolated = {"latitude": atan2(z, hypot(x, y)), "longitude": atan2(y, x)}
    return segments.withColumn("frame", frame).select(
        "id",
        timestamp_micros("frame").alias("frame_ts"),
        *[
            when(fraction * arc > 0, degrees(angle)).otherwise(col(name)).alias(name)
            for name, angle in interpolated.items()
        ],
        (col("altitude") + fraction * expr("next_altitude - altitude")).alias(
            "altitude"
        ),
    )
