"""Detection of duplicate flight ids that track the same aircraft."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, struct, xxhash64

from skytally.functions.geo import POSITION, great_circle_km, has_valid_position
from skytally.functions.text import is_known, clean_feed_value
from skytally.operators.cleaning import has_route
from skytally.operators.joins import tiled_join
from skytally.operators.sightings import sightings
from skytally.operators.spatial import (
    CELL,
    Axis,
    build_earth_axes,
    in_own_cell,
    in_reachable_cells,
    grid_cell_id,
)
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import keeps_only_result, materialize, shuffles_released
from skytally.schemas import ROUTE

_CALLSIGN_KEY = ["callsign", "snapshot_ts"]
_IDENTITY_COLUMNS = ["icao_24bit", "registration"]
_MAIN_POSITION = ("main_latitude", "main_longitude")

# Sentinel join keys for a missing identifier and a wildcard. Neither collides with a real value.
_UNKNOWN, _ANY = "N/A", ""


@keeps_only_result
def twin_flights(flights: DataFrame, within_km: float = 5) -> DataFrame:
    """Return each duplicate flight id with its main id, snapshot count and time range.

    Two sightings match if they share a callsign and a snapshot, have valid positions within
    ``within_km`` of each other, and have no conflicting known transponder address or
    registration. Among a sighting and its matches, the main id is the smallest id that has a
    route, falling back to the smallest id overall.
    """
    rank = struct((~has_route().eqNullSafe(True)).alias("lacks_route"), "id").alias(
        "rank"
    )
    observations = (
        sightings(flights, "callsign", *_IDENTITY_COLUMNS, *ROUTE, *POSITION)
        .filter(is_known("callsign") & has_valid_position())
        .select(
            *_CALLSIGN_KEY,
            *POSITION,
            rank,
            *[clean_feed_value(name).alias(name) for name in _IDENTITY_COLUMNS],
        )
    )
    axes = build_earth_axes(POSITION, within_km, 4 * within_km)
    with shuffles_released(flights.sparkSession):
        candidates = materialize(
            _find_duplicate_candidates(materialize(observations), axes)
        )
    return (
        _join_compatible_neighbours(candidates, axes)
        .filter("main < rank")
        .filter(great_circle_km(POSITION, _MAIN_POSITION) <= within_km)
        .groupBy("rank.id", *_CALLSIGN_KEY)
        .agg(F.min("main").id.alias("main_id"))
        .groupBy("id", "main_id", "callsign")
        .agg(
            count("*").alias("n_snapshots"),
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
        )
    )


def _find_duplicate_candidates(observations: DataFrame, axes: list[Axis]) -> DataFrame:
    """Prefilter to possible duplicates, shuffling only hashes. A row may be returned twice.

    Duplicates share a transponder address, or one has no address and the other is within range.
    This avoids exploding the many other aircraft with the same callsign by cell and join key.
    """
    aircraft_hash = xxhash64(*_CALLSIGN_KEY, "icao_24bit")
    address_counts = (
        observations.filter("icao_24bit IS NOT NULL")
        .groupBy(aircraft_hash.alias("clue"))
        .count()
    )
    missing_address = in_reachable_cells(
        observations.filter("icao_24bit IS NULL"), axes
    )
    cell_hashes = missing_address.select(xxhash64(*_CALLSIGN_KEY, CELL)).distinct()
    blocking_keys = materialize(
        address_counts.filter("count > 1").select("clue").union(cell_hashes)
    )
    row_keys = explode(
        array(aircraft_hash, xxhash64(*_CALLSIGN_KEY, grid_cell_id(axes)))
    )
    return (
        observations.withColumn("clue", row_keys)
        .join(broadcast_if_small(blocking_keys), "clue", "semi")
        .drop("clue")
    )


def _join_compatible_neighbours(candidates: DataFrame, axes: list[Axis]) -> DataFrame:
    """Self-join nearby sightings, keyed on identifiers so different aircraft are never paired."""
    probes = in_reachable_cells(candidates, axes)
    targets = candidates.groupBy(*_CALLSIGN_KEY, *_IDENTITY_COLUMNS, *POSITION).agg(
        F.min("rank").alias("main")
    )
    targets = in_own_cell(targets, axes).withColumnsRenamed(
        dict(zip(POSITION, _MAIN_POSITION))
    )
    for name in _IDENTITY_COLUMNS:
        probe_keys = f"if({name} IS NULL, array('{_ANY}'), array({name}, '{_UNKNOWN}'))"
        target_keys = f"array(nvl({name}, '{_UNKNOWN}'), '{_ANY}')"
        probes = probes.withColumn(name, explode(expr(probe_keys)))
        targets = targets.withColumn(name, explode(expr(target_keys)))
    return tiled_join(probes, targets, [*_CALLSIGN_KEY, *_IDENTITY_COLUMNS, CELL])
