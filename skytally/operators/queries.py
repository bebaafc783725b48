"""Entry points that run enrichment, indicator and sighting queries on a dataset directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import cleaning, enrich, indicators, sightings
from skytally.operators.adhoc import run_sql
from skytally.schemas import ROUTE
from skytally.sources.dataset import Dataset

PER_SNAPSHOT = ("snapshot_ts",)

AIRLINE_ACTIVITY_SQL = """
    SELECT airline_name, n_rows, coalesce(n_active, 0) AS n_active, longest_active_km
    FROM (
        SELECT airline_name, count(*) AS n_rows
        FROM enriched_flights
        WHERE airline_name IS NOT NULL
        GROUP BY airline_name
    )
    LEFT JOIN (
        SELECT airline_name, count(*) AS n_active, max(distance) AS longest_active_km
        FROM active_flights
        GROUP BY airline_name
    ) USING (airline_name)
"""


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight records that have a route."""
    return cleaning.routed_flights(Dataset(spark, data_dir).flights_with_extras())


def flight_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routed records with both airports' location and continent, and the route distance."""
    dataset = Dataset(spark, data_dir)
    routed = cleaning.routed_flights(dataset.flights()).select(*ROUTE, "record_id")
    return enrich.with_distance(enrich.with_airports(routed, dataset.airports()))


def aircraft_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to every model name that matches its aircraft code."""
    dataset = Dataset(spark, data_dir)
    matches = enrich.with_aircraft(dataset.flights(), dataset.planes())
    return matches.select("record_id", "aircraft_code", "aircraft_name")


def airline_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to every airline matching one of its codes, and report which matched."""
    dataset = Dataset(spark, data_dir)
    matches = enrich.with_airlines(dataset.flights(), dataset.airlines())
    return matches.select("record_id", "airline_name", "airline_country", "matched_on")


def enriched_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table: one row per routed record and combination of matching lookup rows."""
    dataset = Dataset(spark, data_dir)
    return enrich.enrich(dataset.flights_with_extras(), dataset.lookups())


def enriched_flights_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table with exactly one row per routed record."""
    dataset = Dataset(spark, data_dir)
    return enrich.enrich(dataset.flights_with_extras(), dataset.lookups(), match="best")


def active_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airborne rows of the wide table."""
    return cleaning.active_flights(enriched_flights(spark, data_dir))


def top_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline with the most airborne flights per snapshot."""
    return indicators.top_airline(_load_enriched_flights(spark, data_dir), PER_SNAPSHOT)


def top_regional_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top airline by airborne intracontinental flights per snapshot and continent."""
    return indicators.top_regional_airline(
        _load_enriched_flights(spark, data_dir), PER_SNAPSHOT
    )


def longest_active_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airborne flights with the longest route per snapshot."""
    dataset = Dataset(spark, data_dir)
    select_longest = partial(indicators.longest_active_flight, by=PER_SNAPSHOT)
    return enrich.enrich(
        dataset.flights_with_extras(), dataset.lookups(), choose=select_longest
    )


def mean_distance_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean route distance per snapshot and origin continent."""
    return indicators.mean_distance_per_continent(
        _load_enriched_flights(spark, data_dir), PER_SNAPSHOT
    )


def top_aircraft_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft model with the most airborne flights per snapshot."""
    return indicators.top_aircraft_model(
        _load_enriched_flights(spark, data_dir), PER_SNAPSHOT
    )


def top_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manufacturer with the most airborne flights per snapshot."""
    manufacturers = Dataset(spark, data_dir).makers()
    return indicators.top_manufacturer(
        _load_enriched_flights(spark, data_dir), manufacturers, PER_SNAPSHOT
    )


def top_models_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most used models per snapshot and airline."""
    return indicators.top_models_per_airline(
        _load_enriched_flights(spark, data_dir), PER_SNAPSHOT
    )


def top_models_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most used models per snapshot and airline home country."""
    return indicators.top_models_per_country(
        _load_enriched_flights(spark, data_dir), PER_SNAPSHOT
    )


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per snapshot and airport."""
    return indicators.airport_traffic(
        _load_enriched_flights(spark, data_dir), PER_SNAPSHOT
    )


def most_imbalanced_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports whose departure and arrival counts differ most in each snapshot."""
    return indicators.most_imbalanced_airport(
        _load_enriched_flights(spark, data_dir), PER_SNAPSHOT
    )


def sql_over_flights(
    spark: SparkSession, data_dir: str, statement: str = AIRLINE_ACTIVITY_SQL
) -> DataFrame:
    """Run SQL against ``enriched_flights`` and ``active_flights``. Defaults to airline totals."""
    return run_sql(enriched_flights(spark, data_dir), statement)


def dedupe_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per flight and snapshot."""
    return sightings.dedupe_sightings(Dataset(spark, data_dir).flights())


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flight, with its timestamps, aircraft, airline and route."""
    return sightings.flight_legs(Dataset(spark, data_dir).flights())


def _load_enriched_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide table for aggregations, skipping the discovery of extra feed columns."""
    dataset = Dataset(spark, data_dir)
    return enrich.enrich(dataset.flights(), dataset.lookups())
