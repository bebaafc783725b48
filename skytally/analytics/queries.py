"""Entry points that run each report on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import (
    airspace,
    fleet,
    playback,
    proximity,
    quality,
    routes,
    sketches,
    tracks,
    traffic,
    twins,
)
from skytally.operators.queries import (
    enriched_flights,
    flight_legs,
    mean_distance_per_continent,
    top_regional_airline,
)
from skytally.runtime.scratch import create_scratch_dir
from skytally.sources.dataset import Dataset


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, invalid and late records per snapshot."""
    return quality.feed_quality_report(Dataset(spark, data_dir).flights())


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of ingestion delay."""
    return quality.feed_lateness(Dataset(spark, data_dir).flights())


def twin_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight ids that duplicate another flight of the same aircraft."""
    return twins.twin_flights(Dataset(spark, data_dir).flights())


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per snapshot through cleaning, enrichment and the indicator filters."""
    data = Dataset(spark, data_dir)
    return quality.cleaning_funnel(data.flights(), data.lookups())


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all snapshots, flagging those that follow a missed capture or are truncated."""
    return quality.snapshot_gaps(Dataset(spark, data_dir).flights())


def snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained and dropped flights between consecutive snapshots."""
    return quality.snapshot_turnover(Dataset(spark, data_dir).flights())


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed codes that are missing from the lookup tables."""
    data = Dataset(spark, data_dir)
    return quality.unmatched_codes(data.flights(), data.lookups())


def ambiguous_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate lookup codes that cause join fan-out."""
    data = Dataset(spark, data_dir)
    return quality.ambiguous_lookup_codes(data.flights(), data.lookups())


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and distance of each observed route."""
    data = Dataset(spark, data_dir)
    return routes.route_distances(data.flights(), data.airports())


def busiest_routes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by flight count for each day."""
    return routes.busiest_routes_daily(Dataset(spark, data_dir).flights())


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading airline and market concentration for each airport pair."""
    return routes.route_competition(Dataset(spark, data_dir).flights())


def airline_network_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure network overlap for each pair of airlines that share an airport."""
    return routes.airline_network_overlap(Dataset(spark, data_dir).flights())


def model_range_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact route distance percentiles per aircraft model."""
    data = Dataset(spark, data_dir)
    return routes.model_range_percentiles(
        data.flights(), data.airports(), data.planes()
    )


def continent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic between continents over the full history, with totals."""
    return traffic.continent_flows(enriched_flights(spark, data_dir))


def airline_daily_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airlines by airborne flights for each day."""
    return traffic.airline_daily_ranking(enriched_flights(spark, data_dir))


def leader_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which one airline ranked first on a continent."""
    return traffic.leader_spells(top_regional_airline(spark, data_dir))


def indicator_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly mean route distance per continent, with its 24-hour average."""
    return traffic.resample_hourly(mean_distance_per_continent(spark, data_dir))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily airborne traffic on a one-degree grid."""
    return traffic.traffic_density_grid(Dataset(spark, data_dir).flights())


def takeoffs_and_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect take-off and landing events."""
    return tracks.takeoffs_and_landings(Dataset(spark, data_dir).flights())


def destination_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each flight's reported destination."""
    return tracks.destination_changes(Dataset(spark, data_dir).flights())


def flown_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each flight's observed track, excluding impossible position jumps."""
    return tracks.flown_distance(Dataset(spark, data_dir).flights())


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between each aircraft's consecutive flights."""
    return fleet.aircraft_turnarounds(flight_legs(spark, data_dir))


def fleet_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum airborne hours per day, airline and aircraft type."""
    return fleet.fleet_utilisation(flight_legs(spark, data_dir))


def connection_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the onward connections for each arrival."""
    return fleet.connection_opportunities(flight_legs(spark, data_dir))


def nearest_airport_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each aircraft on the ground to the nearest airfield."""
    data = Dataset(spark, data_dir)
    return proximity.nearest_airport_on_ground(data.flights(), data.airfields())


def close_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airborne flights within five nautical miles and 1,000 feet of another flight."""
    return airspace.close_aircraft(Dataset(spark, data_dir).flights())


def approx_distinct_aircraft(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily fleet sketches and use them to estimate daily and weekly airline fleet sizes."""
    root = output or create_scratch_dir(spark)
    table = sketches.fleet_summary_table(spark, f"{root}/fleet_summaries")
    table.overwrite_days(sketches.fleet_summaries(Dataset(spark, data_dir).flights()))
    return sketches.estimate_active_fleet(table.read())


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate route distance quantiles per continent."""
    return sketches.estimate_distance_quantiles(enriched_flights(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.1% of the records, with estimated counts."""
    return sketches.find_frequent_routes(Dataset(spark, data_dir).flights())


def track_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each flight's position and altitude at five-minute steps between sightings."""
    return playback.track_playback(Dataset(spark, data_dir).flights())
