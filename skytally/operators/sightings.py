"""Deduplicate feed records into sightings and aggregate them into flight legs.

The feed contains duplicates and corrections. A *sighting* is the latest record received for a
flight in a snapshot, and a *leg* is one flight from gate to gate. Each id has at most one sighting
per capture regardless of its record count, which bounds the size of every per-flight window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from skytally.functions.text import is_known
from skytally.operators.cleaning import is_active
from skytally.operators.ranking import latest_per_key
from skytally.schemas import DESTINATION, ORIGIN

SIGHTING_KEY = ("id", "snapshot_ts")

LEG_CODES = ("registration", "aircraft_code", "airline_icao", ORIGIN, DESTINATION)


def sightings(
    flights: DataFrame, *columns: str, arrival: str = "record_id"
) -> DataFrame:
    """Return the latest row per flight and snapshot, with the given columns (all by default).

    Pass only the required columns so that the rest are pruned from the scan and shuffle.
    """
    df = flights.select(*SIGHTING_KEY, arrival, *columns) if columns else flights
    return latest_per_key(df.filter("id IS NOT NULL"), SIGHTING_KEY, [arrival])


def flight_window() -> WindowSpec:
    """Return a window partitioned by flight and ordered by snapshot time."""
    return Window.partitionBy("id").orderBy("snapshot_ts")


def dedupe_sightings(flights: DataFrame) -> DataFrame:
    """Whole sightings, each with the number of rows and of distinct records that it stands for.

    One scan is reduced to records and then to sightings, both before their shuffle.
    """
    record_key = [*SIGHTING_KEY, "record_id"]
    order_by = ["record_id"]
    copy_count = count("*").alias("_copies")
    records = latest_per_key(
        flights.filter("id IS NOT NULL"), record_key, order_by, copy_count
    )
    counts = F.sum("_copies").alias("n_rows"), count("*").alias("n_versions")
    return latest_per_key(records, SIGHTING_KEY, order_by, *counts).drop("_copies")


def flight_legs(flights: DataFrame, code_cols: Sequence[str] = LEG_CODES) -> DataFrame:
    """Return one row per flight with its seen and airborne time ranges and latest known codes."""
    return aggregate_legs(sightings(flights, "on_ground", *code_cols), code_cols)


def aggregate_legs(
    flight_sightings: DataFrame, code_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate sightings into the ``flight_legs`` output, plus any additional aggregates."""
    snapshot_ts = col("snapshot_ts")
    airborne_at = when(is_active(), snapshot_ts)
    return flight_sightings.groupBy("id").agg(
        count("*").alias("n_sightings"),
        F.min(snapshot_ts).alias("first_seen"),
        F.max(snapshot_ts).alias("last_seen"),
        F.min(airborne_at).alias("first_airborne"),
        F.max(airborne_at).alias("last_airborne"),
        *[
            max_by(name, when(is_known(name), snapshot_ts)).alias(name)
            for name in code_cols
        ],
        *aggregates,
    )
