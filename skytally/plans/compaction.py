"""Compact the raw zone's text files into a typed, columnar history partitioned by day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from skytally.functions.time import utc_day
from skytally.operators.ranking import latest_per_key
from skytally.schemas import FLIGHTS_SCHEMA, LONG, build_schema
from skytally.sources.raw_zone import read_raw_zone
from skytally.storage.tables import DailyTable


class CompactedHistory:
    """Deduplicated archive records. ``n_copies`` preserves how often each was received."""

    def __init__(
        self, spark: SparkSession, path: str, flight_schema: StructType = FLIGHTS_SCHEMA
    ):
        self.spark = spark
        self.flight_schema = flight_schema
        self.table = DailyTable(
            spark, path, build_schema(flight_schema, n_copies=LONG), "snapshot_ts"
        )

    def compact(
        self, raw_zone: str, first_day: date | None = None, last_day: date | None = None
    ) -> None:
        """Overwrite the given days, or all archived days by default. The raw zone is not modified."""
        archived = read_raw_zone(
            self.spark, raw_zone, first_day, last_day, self.flight_schema
        )
        records = archived.select(*self.flight_schema.names)
        copy_count = count("*").alias("n_copies")
        deduplicated = latest_per_key(
            records, ["record_id", "snapshot_ts"], ["record_id"], copy_count
        )
        self.table.overwrite_days(deduplicated)

    def summary(self) -> DataFrame:
        """Return each stored day's snapshot coverage and row counts before and after compaction."""
        day = utc_day("snapshot_ts").cast("string").alias("tech_day")
        return (
            self.table.read()
            .groupBy("snapshot_ts")
            .agg(F.sum("n_copies").alias("n_read"), count("*").alias("n_written"))
            .groupBy(day)
            .agg(
                F.sum("n_read").alias("n_rows_read"),
                F.sum("n_written").alias("n_rows_written"),
                count("*").alias("n_snapshots"),
                F.min("snapshot_ts").alias("first_snapshot"),
                F.max("snapshot_ts").alias("last_snapshot"),
            )
        )
