"""Match aircraft on the ground to the nearest airfield."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from skytally.functions.geo import (
    AIRPORT_POINT,
    POSITION,
    great_circle_km,
    is_valid_coordinate,
)
from skytally.operators.sightings import SIGHTING_KEY, sightings
from skytally.operators.spatial import (
    CELL,
    build_earth_axes,
    in_own_cell,
    in_reachable_cells,
)
from skytally.runtime.broadcast import broadcast_if_small


def nearest_airport_on_ground(
    flights: DataFrame, airfields: DataFrame, within_km: float = 10
) -> DataFrame:
    """Return the nearest airfield for each on-ground sighting, or nulls if none is in range."""
    return find_nearest_airfields(
        sightings(flights, "on_ground", *POSITION), airfields, within_km
    )


def find_nearest_airfields(
    sightings_df: DataFrame, airfields: DataFrame, within_km: float = 10
) -> DataFrame:
    """Match precomputed on-ground sightings to the nearest airfield.

    Airfields are replicated to neighbouring cells, so each sighting needs only one cell lookup.
    """
    on_ground = sightings_df.filter("on_ground = 1").filter(is_valid_coordinate())
    sighting_cells = in_own_cell(
        on_ground, build_earth_axes(POSITION, within_km, 2 * within_km)
    )
    airfield_cells = in_reachable_cells(
        airfields, build_earth_axes(AIRPORT_POINT, within_km, 2 * within_km)
    )
    candidate = when(
        col("distance_km") <= within_km, struct("distance_km", "airport_ident")
    )
    return (
        sighting_cells.join(broadcast_if_small(airfield_cells), CELL, "left")
        .withColumn("distance_km", great_circle_km(POSITION, AIRPORT_POINT))
        .groupBy(*SIGHTING_KEY)
        .agg(F.min(candidate).alias("nearest"))
        .select(*SIGHTING_KEY, "nearest.airport_ident", "nearest.distance_km")
    )
