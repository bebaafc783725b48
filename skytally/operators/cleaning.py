"""Filter flight records by route validity and airborne status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skytally.functions.text import FEED_NULL_MARKERS, is_known
from skytally.schemas import DESTINATION, ORIGIN


def has_route(markers: Sequence[str] = FEED_NULL_MARKERS) -> Column:
    """True if neither airport code is null or a null marker. Empty and unrecognised codes pass."""
    return ~col(ORIGIN).isin(*markers) & ~col(DESTINATION).isin(*markers)


def is_active() -> Column:
    """True if the flight is airborne."""
    return col("on_ground") == 0


def routed_flights(
    flights: DataFrame, markers: Sequence[str] = FEED_NULL_MARKERS
) -> DataFrame:
    """Return records that have a route. These are the input to the indicators."""
    return flights.filter(has_route(markers))


def active_flights(flights: DataFrame) -> DataFrame:
    """Return airborne flight records. Records with a null ``on_ground`` flag are excluded."""
    return flights.filter(is_active())


def filter_known_routes(flights: DataFrame) -> DataFrame:
    """Return records with both airports known. Unlike ``routed_flights``, exclude empty codes."""
    return flights.filter(is_known(ORIGIN) & is_known(DESTINATION))


def filter_distinct_endpoints(flights: DataFrame) -> DataFrame:
    """Return records with a known route whose origin and destination differ."""
    return filter_known_routes(flights).filter(f"{ORIGIN} != {DESTINATION}")
