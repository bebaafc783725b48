"""Ingestion and archiving entry points that run on a dataset directory.

Each writes under ``output`` (scratch space by default) and returns results read back from there.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skytally.runtime.scratch import create_scratch_dir
from skytally.schemas import FEED_FIELDS, FLIGHTS_SCHEMA
from skytally.sources.dataset import Dataset
from skytally.sources.feed import ingest
from skytally.sources.raw_zone import raw_zone_inventory, read_raw_zone, write_raw_zone


def ingest_feed_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the feed lines, quarantine the invalid ones and return the typed records."""
    output_path = f"{output or create_scratch_dir(spark)}/ingested"
    ingested = ingest(Dataset(spark, data_dir).feed_lines(), output_path)
    return ingested.records.select("line_id", "snapshot_ts", *FEED_FIELDS.names)


def raw_zone_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the flights, and count the rows and distinct flights in each snapshot partition."""
    return raw_zone_inventory(
        read_raw_zone(spark, _archive_flights(spark, data_dir, output))
    )


def raw_zone_day_range(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = date(2023, 12, 31),
    last_day: date | None = date(2024, 1, 1),
) -> DataFrame:
    """Archive the flights, and read back a date range with the original column types."""
    archived = read_raw_zone(
        spark, _archive_flights(spark, data_dir, output), first_day, last_day
    )
    return archived.select(*FLIGHTS_SCHEMA.names, "tech_day")


def _archive_flights(spark: SparkSession, data_dir: str, output: str | None) -> str:
    root = f"{output or create_scratch_dir(spark)}/raw_zone"
    write_raw_zone(Dataset(spark, data_dir).flights_with_extras(), root)
    return root
