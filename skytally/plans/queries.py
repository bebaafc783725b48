"""Entry points for the batch jobs that run on a dataset directory.

Each job writes under ``output`` (a scratch directory by default) and reads back its result.
"""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.catalog import to_metric_rows
from skytally.plans.catch_up import CatchUpJob
from skytally.plans.compaction import CompactedHistory
from skytally.plans.gate import SchemaValidator
from skytally.plans.mart import TrafficMart
from skytally.plans.merge import AirportLookup, FlightHistory
from skytally.plans.release import Release
from skytally.plans.route_repair import repair_routes
from skytally.runtime.scratch import (
    keeps_only_result,
    create_scratch_dir,
    scratch_scope,
)
from skytally.schemas import ROUTE
from skytally.sources.dataset import Dataset
from skytally.sources.feed import parse_feed_lines, filter_valid_records
from skytally.sources.lookups import parse_airport_lines
from skytally.sources.raw_zone import write_raw_zone

DATABASE_URL_SETTING = "spark.skytally.database.url"


def catch_up_after_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stopped_at: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Run the scheduled job up to ``stopped_at``, then restart it to process the backlog."""
    dataset = Dataset(spark, data_dir)
    flights_df = dataset.flights()
    lookups = dataset.lookups()
    root = f"{output or create_scratch_dir(spark)}/scheduled"
    CatchUpJob(spark, root).run_pass(
        flights_df, lookups, pass_no=1, received_before=stopped_at
    )
    restarted_job = CatchUpJob(spark, root)
    restarted_job.run_pass(flights_df, lookups, pass_no=2)
    return restarted_job.history.figures()


def daily_traffic_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the daily traffic counts by airline, aircraft model and continents."""
    dataset = Dataset(spark, data_dir)
    mart = TrafficMart(spark, f"{output or create_scratch_dir(spark)}/traffic_mart")
    mart.build(dataset.flights(), dataset.lookups())
    return mart.table.read()


def staging_schema_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the incoming files that match the feed schema and return a report on every file."""
    validator = SchemaValidator(
        spark, f"{output or create_scratch_dir(spark)}/staged_records"
    )
    return validator.load(Dataset(spark, data_dir).feed_lines())


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the flight history and upsert the new feed records into it."""
    dataset = Dataset(spark, data_dir)
    history = FlightHistory(
        spark, f"{output or create_scratch_dir(spark)}/flight_history"
    )
    history.start_from(dataset.flights())
    history.merge(filter_valid_records(parse_feed_lines(dataset.feed_lines())))
    return history.table.read().drop("line_id")


def upsert_airport_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current airport lookup and upsert its next version into it."""
    dataset = Dataset(spark, data_dir)
    lookup = AirportLookup(
        spark, f"{output or create_scratch_dir(spark)}/airport_lookup"
    )
    lookup.start_from(dataset.airports())
    lookup.merge(parse_airport_lines(dataset.lookup_lines("airport_lines")))
    return lookup.table.read()


def compact_raw_zone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the flights to the raw zone, compact it by day and return a summary of each day."""
    root = output or create_scratch_dir(spark)
    flights_df = Dataset(spark, data_dir).flights_with_extras()
    write_raw_zone(flights_df, f"{root}/raw_zone")
    history = CompactedHistory(spark, f"{root}/compact_history", flights_df.schema)
    history.compact(f"{root}/raw_zone")
    return history.summary()


def recover_missing_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sightings with missing airport codes imputed, recording the source of each code."""
    dataset = Dataset(spark, data_dir)
    path = f"{output or create_scratch_dir(spark)}/repaired_flights"
    repaired_df = repair_routes(
        dataset.flights_with_extras(), dataset.airfields("iata_code"), path
    ).read()
    return repaired_df.select(
        "id", "snapshot_ts", *ROUTE, "origin_source", "destination_source"
    )
