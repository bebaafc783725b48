"""Entry points for running the streaming jobs on a dataset directory.

Each reads its source table as a file stream, processes any new files and returns its output table.
Calls with the same ``output`` resume from the checkpoint; if omitted, a scratch directory is used.
"""

from pyspark.sql import DataFrame, SparkSession

from skytally.runtime.scratch import create_scratch_dir
from skytally.schemas import FEED_LINES_SCHEMA
from skytally.sources.dataset import Dataset
from skytally.streaming.archive import FeedArchiver
from skytally.streaming.flight_state import AirportBalance, LatestFlightState
from skytally.streaming.hourly_traffic import HourlyAirlineTraffic
from skytally.streaming.job import read_file_stream
from skytally.streaming.refresh import IndicatorRefresh
from skytally.streaming.sessions import AircraftSessions


def incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the indicator history with new and late-arriving records and return it."""
    dataset = Dataset(spark, data_dir)
    root = f"{output or create_scratch_dir(spark)}/indicator_refresh"
    job = IndicatorRefresh(spark, root, dataset.location("flights"), dataset.lookups())
    job.drain(read_file_stream(spark, job.landing))
    return job.history.figures()


def stream_feed_to_raw_zone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the feed to the raw zone and report archived and quarantined lines per snapshot."""
    root = output or create_scratch_dir(spark)
    job = FeedArchiver(spark, f"{root}/feed_archiver", f"{root}/raw_zone")
    job.drain(
        read_file_stream(
            spark, Dataset(spark, data_dir).location("feed_lines"), FEED_LINES_SCHEMA
        )
    )
    return job.inventory()


def stream_hourly_airline_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate airborne records by airline and hour."""
    root = f"{output or create_scratch_dir(spark)}/hourly_airline_traffic"
    job = HourlyAirlineTraffic(spark, root, Dataset(spark, data_dir).airlines())
    job.drain(_read_flight_stream(spark, data_dir))
    return job.table.read()


def stream_latest_flight_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest known state of each flight."""
    job = LatestFlightState(
        spark, f"{output or create_scratch_dir(spark)}/latest_flight_state"
    )
    job.drain(_read_flight_stream(spark, data_dir))
    return job.table.read()


def stream_aircraft_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the activity sessions of each aircraft."""
    job = AircraftSessions(
        spark, f"{output or create_scratch_dir(spark)}/aircraft_sessions"
    )
    job.drain(_read_flight_stream(spark, data_dir))
    return job.table.read().drop("delivery_no")


def stream_airport_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count outbound and inbound flights per airport, using each flight's latest route."""
    job = AirportBalance(
        spark, f"{output or create_scratch_dir(spark)}/airport_balance"
    )
    job.drain(_read_flight_stream(spark, data_dir))
    return job.table.read().drop("delivery_no")


def _read_flight_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(spark, Dataset(spark, data_dir).location("flights"))
