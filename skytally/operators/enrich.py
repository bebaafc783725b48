"""Enrich feed records into the wide table used by every indicator.

Every step is a filter, a projection or an equi-join to a lookup table. As long as the lookups are
small enough to broadcast, flights are never shuffled and the pipeline runs as one codegen stage.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, struct
from pyspark.sql.types import StructType

from skytally.functions.geo import Point, great_circle_km
from skytally.functions.text import FEED_NULL_MARKERS
from skytally.operators.cleaning import routed_flights
from skytally.operators.ranking import top_n
from skytally.runtime.broadcast import broadcast_if_small
from skytally.schemas import (
    FLIGHTS_SCHEMA,
    FLOAT,
    ROUTE,
    STRING,
    build_schema,
    select_fields,
)
from skytally.sources.lookups import Lookups

MatchMode = Literal["all", "best"]

ORIGIN_POINT: Point = ("origin_latitude_deg", "origin_longitude_deg")
DESTINATION_POINT: Point = ("destination_latitude_deg", "destination_longitude_deg")
ORIGIN_CONTINENT = "origin_airport_continent"
DESTINATION_CONTINENT = "destination_airport_continent"

_ADDED_COLUMNS = build_schema(
    destination_latitude_deg=FLOAT,
    destination_longitude_deg=FLOAT,
    destination_airport_continent=STRING,
    origin_latitude_deg=FLOAT,
    origin_longitude_deg=FLOAT,
    origin_airport_continent=STRING,
    distance=FLOAT,
    aircraft_name=STRING,
    airline_name=STRING,
    airline_country=STRING,
)


def enrich(
    flights: DataFrame,
    lookups: Lookups,
    match: MatchMode = "all",
    markers: Sequence[str] = FEED_NULL_MARKERS,
    choose: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Enrich flights that have a route with airport, distance, aircraft model and airline columns.

    Lookup keys are not unique. With ``match="all"`` each record fans out to one row per combination
    of matching lookup rows, as in the published indicators. With ``match="best"`` it produces
    exactly one row. Unmatched codes produce nulls, and extra feed columns pass through.

    ``choose`` can filter rows by airport or distance before the aircraft and airline joins.
    """
    if match not in ("all", "best"):
        raise ValueError(f"match must be 'all' or 'best', not {match!r}")
    airports = lookups.airports
    planes = lookups.planes
    add_airline = with_airlines
    if match == "best":
        airports = deduplicate_airports(airports)
        add_airline = with_best_airline
        planes = _deduplicate_by_code(planes, "aircraft_code", "aircraft_name")
    return (
        flights.transform(routed_flights, markers)
        .transform(with_airports, airports)
        .transform(with_distance)
        .transform(choose)
        .transform(with_aircraft, planes)
        .transform(add_airline, lookups.airlines)
        .select(*enriched_schema(flights.schema).names)
    )


def enriched_schema(flights: StructType = FLIGHTS_SCHEMA) -> StructType:
    """Return the output schema of ``enrich`` for the given input schema."""
    passthrough_columns = [
        n for n in flights.names if n not in (*ROUTE, "airline_icao", "airline_iata")
    ]
    return build_schema(
        select_fields(flights, *ROUTE, *passthrough_columns), _ADDED_COLUMNS
    )


def is_regional() -> Column:
    """True if the origin and destination are on the same, non-null continent."""
    return col(ORIGIN_CONTINENT) == col(DESTINATION_CONTINENT)


def has_route_distance() -> Column:
    """True if the route distance is non-null and positive."""
    return col("distance") > 0


def with_airport(flights: DataFrame, airports: DataFrame, endpoint: str) -> DataFrame:
    """Add the coordinates and continent of the ``origin`` or the ``destination``."""
    airport_lookup = airports.selectExpr(
        f"iata_code AS {endpoint}_airport_iata",
        f"latitude_deg AS {endpoint}_latitude_deg",
        f"longitude_deg AS {endpoint}_longitude_deg",
        f"continent AS {endpoint}_airport_continent",
    )
    return flights.join(
        broadcast_if_small(airport_lookup), f"{endpoint}_airport_iata", "left"
    )


def with_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the coordinates and continent of both the origin and the destination."""
    return with_airport(
        with_airport(flights, airports, "destination"), airports, "origin"
    )


def with_distance(flights: DataFrame) -> DataFrame:
    """Add the route distance in km. Its 32-bit precision determines ties for the longest route."""
    distance_km = great_circle_km(ORIGIN_POINT, DESTINATION_POINT)
    return flights.withColumn("distance", distance_km.cast("float"))


def with_aircraft(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Left join on aircraft code to add ``aircraft_name``, producing one row per matching model."""
    return flights.join(broadcast_if_small(planes), "aircraft_code", "left")


def with_airlines(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Left join airlines on ICAO or IATA code, producing one row per matching airline.

    Adds ``airline_name``, ``airline_country`` and ``matched_on``: both, icao, iata or none.

    An OR join condition would require a nested loop join. Instead, airlines are unpivoted to one
    row per code and flights are exploded to one row per join key, which allows a hash join. The
    IATA lookup always runs and is the one that preserves unmatched flights.
    """
    icao_codes = airlines.selectExpr("airline_icao", "true AS _icao_listed").distinct()
    airline_lookup = airlines.selectExpr(
        "stack(2, true, airline_icao, false, airline_iata) AS (_by_icao, _code)",
        "airline_icao AS _icao",
        "airline_iata AS _iata",
        "airline_name",
        "airline_country",
    )
    is_icao_lookup = expr("explode(if(_icao_listed, array(true, false), array(false)))")
    matched_on = expr(
        """CASE WHEN _icao = airline_icao AND _iata = airline_iata THEN 'both'
                WHEN _icao = airline_icao THEN 'icao'
                WHEN _iata = airline_iata THEN 'iata'
                ELSE 'none' END"""
    )
    return (
        flights.join(broadcast_if_small(icao_codes), "airline_icao", "left")
        .withColumn("_by_icao", is_icao_lookup)
        .withColumn("_code", expr("if(_by_icao, airline_icao, airline_iata)"))
        .join(broadcast_if_small(airline_lookup), ["_by_icao", "_code"], "left")
        .withColumn("matched_on", matched_on)
        .filter("_by_icao OR _icao_listed IS NULL OR matched_on = 'iata'")
        .drop("_icao_listed", "_by_icao", "_code", "_icao", "_iata")
    )


def with_best_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add the best airline match, preferring ICAO to IATA and breaking ties by name and country."""
    airline = struct("airline_name", "airline_country")
    for join_key in ("airline_icao", "airline_iata"):
        deduplicated = _deduplicate_by_code(
            airlines, join_key, "airline_name", "airline_country"
        )
        airline_lookup = deduplicated.select(join_key, airline.alias(f"_by_{join_key}"))
        flights = flights.join(broadcast_if_small(airline_lookup), join_key, "left")
    enriched = flights.withColumn(
        "_airline", coalesce("_by_airline_icao", "_by_airline_iata")
    )
    return enriched.select("*", "_airline.*").drop(
        "_airline", "_by_airline_icao", "_by_airline_iata"
    )


def deduplicate_airports(airports: DataFrame) -> DataFrame:
    """Keep the first row per IATA code, sorted by latitude, longitude and continent, nulls last."""
    return _deduplicate_by_code(
        airports, "iata_code", "latitude_deg", "longitude_deg", "continent"
    )


def _deduplicate_by_code(
    lookup: DataFrame, key_column: str, *order_by: str
) -> DataFrame:
    return top_n(
        lookup, 1, [asc_nulls_last(name) for name in order_by], by=[key_column]
    )
