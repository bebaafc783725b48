"""Flight events and distances derived from consecutive sightings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, when

from skytally.functions.geo import POSITION, great_circle_km, is_valid_coordinate
from skytally.functions.text import is_known, clean_feed_value
from skytally.functions.time import minutes_between
from skytally.operators.cleaning import is_active
from skytally.operators.sightings import flight_window, sightings
from skytally.schemas import DESTINATION, ORIGIN, ROUTE


def takeoffs_and_landings(flights: DataFrame) -> DataFrame:
    """Return one row per ``on_ground`` transition of a flight, with the corresponding airport."""
    return (
        sightings(flights, "on_ground", *ROUTE)
        .filter("on_ground IN (0, 1)")
        .withColumns(
            {
                "previous_ts": lag("snapshot_ts").over(flight_window()),
                "previous_flag": lag("on_ground").over(flight_window()),
            }
        )
        .filter("on_ground != previous_flag")
        .select(
            "id",
            "snapshot_ts",
            "previous_ts",
            when(is_active(), "takeoff").otherwise("landing").alias("movement"),
            when(is_active(), clean_feed_value(ORIGIN))
            .otherwise(clean_feed_value(DESTINATION))
            .alias("airport_iata"),
        )
    )


def destination_changes(flights: DataFrame) -> DataFrame:
    """Return one row per change from one known destination to another, such as a diversion."""
    return (
        sightings(flights, "on_ground", DESTINATION)
        .filter(is_known(DESTINATION))
        .select(
            "id",
            "snapshot_ts",
            lag(DESTINATION).over(flight_window()).alias("old_destination"),
            col(DESTINATION).alias("new_destination"),
            is_active().eqNullSafe(True).alias("airborne"),
        )
        .filter("old_destination != new_destination")
    )


def flown_distance(flights: DataFrame, max_speed_kmh: float = 1500) -> DataFrame:
    """Sum each flight's track length, excluding and counting segments above ``max_speed_kmh``."""
    lag_columns = {
        f"previous_{name}": lag(name).over(flight_window())
        for name in ("snapshot_ts", *POSITION)
    }
    segments = (
        sightings(flights, *POSITION)
        .filter(is_valid_coordinate())
        .withColumns(lag_columns)
        .filter("previous_snapshot_ts IS NOT NULL")
        .select(
            "id",
            great_circle_km(
                ("previous_latitude", "previous_longitude"), POSITION
            ).alias("km"),
            (minutes_between("previous_snapshot_ts", "snapshot_ts") / 60).alias(
                "hours"
            ),
        )
    )
    is_speed_outlier = col("km") / col("hours") > max_speed_kmh
    return segments.groupBy("id").agg(
        count("*").alias("n_segments"),
        count_if(is_speed_outlier).alias("n_jumps"),
        F.sum(when(is_speed_outlier, 0.0).otherwise(col("km"))).alias("flown_km"),
    )
