"""End-to-end ETL for one capture: archive the feed, enrich it and write the seven indicators."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from skytally.functions.time import timestamp_literal
from skytally.operators.indicators import compute_all_indicators
from skytally.plans.catalog import Results, indicator_schemas
from skytally.runtime.parallel import run_in_parallel
from skytally.runtime.scratch import scratch_scope
from skytally.schemas import FLIGHTS_SCHEMA
from skytally.sources.feed import read_flights, with_capture_metadata
from skytally.sources.lookups import Lookups
from skytally.sources.raw_zone import write_raw_zone
from skytally.storage.tables import Table


def run_flight_etl(
    spark: SparkSession,
    flights_path: str,
    airports_path: str,
    planes_path: str,
    airlines_path: str,
    raw_zone_path: str,
    indicators_path: str,
    schema: StructType = FLIGHTS_SCHEMA,
    file_format: str = "parquet",
    captured_at: datetime | None = None,
) -> Results:
    """Run the ETL job and return the indicator tables keyed by name.

    Raw flights are archived to ``raw_zone_path``. The entire input is treated as one snapshot, and
    each indicator overwrites its table under ``indicators_path``.

    Pass ``captured_at`` for records that come directly from the feed, without a ``snapshot_ts``.
    """
    feed = read_flights(spark, flights_path, schema, file_format)
    if captured_at is not None:
        feed = with_capture_metadata(feed, timestamp_literal(captured_at))
    tables = {
        name: Table(spark, f"{indicators_path}/{name}", table_schema)
        for name, table_schema in indicator_schemas(schema).items()
    }

    def archive_feed() -> None:
        write_raw_zone(feed, raw_zone_path)

    def write_indicators() -> None:
        lookups = Lookups.from_files(
            spark, airports_path, planes_path, airlines_path
        ).stored()
        results = compute_all_indicators(feed, lookups)
        run_in_parallel(
            spark, tables, lambda name: tables[name].overwrite(results[name])
        )

    with scratch_scope():
        run_in_parallel(spark, [archive_feed, write_indicators], lambda step: step())
    return {name: table.read() for name, table in tables.items()}
