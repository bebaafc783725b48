"""Imputation of missing airport codes for flights that cleaning would otherwise drop."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnotnull,
    last,
    max_by,
    min_by,
    when,
)

from skytally.analytics.proximity import find_nearest_airfields
from skytally.functions.text import clean_feed_value
from skytally.operators.cleaning import is_active
from skytally.operators.sightings import SIGHTING_KEY, flight_window, sightings
from skytally.runtime.scratch import materialize, scratch_scope
from skytally.schemas import DESTINATION, ORIGIN
from skytally.storage.tables import DailyTable


@scratch_scope()
def repair_routes(flights: DataFrame, airports: DataFrame, path: str) -> DailyTable:
    """Overwrite the table at ``path`` with all sightings, imputing airport codes where possible.

    ``airports`` holds airfields identified by IATA code. The ``origin_source`` and
    ``destination_source`` columns record the first of these sources to provide a code:

    ``feed``: the sighting itself. ``flight``: the flight's most recent earlier sighting with a code
    (forward fill), or else its next one (backward fill). ``position``: the last airport where it
    was on the ground before its first airborne sighting (origin), or the first such airport after
    its last airborne sighting (destination).
    """
    sightings_df = materialize(sightings(flights))
    ground_airports_df = find_nearest_airfields(sightings_df, airports).dropna()
    ground_airports_df = ground_airports_df.select(
        *SIGHTING_KEY, col("airport_ident").alias("_stand")
    )
    snapshot_ts = col("snapshot_ts")
    full_flight_window = Window.partitionBy("id")
    airborne_ts = when(is_active(), snapshot_ts)
    on_ground_ts = when(isnotnull("_stand"), snapshot_ts)
    enriched_df = sightings_df.join(
        ground_airports_df, list(SIGHTING_KEY), "left"
    ).withColumns(
        {
            "_before": when(
                snapshot_ts < F.min(airborne_ts).over(full_flight_window), on_ground_ts
            ),
            "_after": when(
                snapshot_ts > F.max(airborne_ts).over(full_flight_window), on_ground_ts
            ),
        }
    )
    repaired_df = enriched_df.withColumns(
        _coalesce_airport_code(ORIGIN, "origin_source", max_by("_stand", "_before"))
        | _coalesce_airport_code(
            DESTINATION, "destination_source", min_by("_stand", "_after")
        )
    ).select(*flights.columns, "origin_source", "destination_source")

    table = DailyTable(flights.sparkSession, path, repaired_df.schema, "snapshot_ts")
    table.overwrite(repaired_df)
    return table


def _coalesce_airport_code(
    code_col: str, source_col: str, ground_airport: Column
) -> dict[str, Column]:
    feed_code = clean_feed_value(code_col)
    full_flight_window = flight_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_code = last(feed_code, True).over(flight_window())
    first_code = first(feed_code, True).over(full_flight_window)
    codes_by_source = {
        "feed": feed_code,
        "flight": coalesce(previous_code, first_code),
        "position": ground_airport.over(full_flight_window),
    }
    sources = [
        when(code.isNotNull(), source) for source, code in codes_by_source.items()
    ]
    return {
        code_col: coalesce(*codes_by_source.values()),
        source_col: coalesce(*sources),
    }
