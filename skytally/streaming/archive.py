"""Stream feed lines into the raw zone and quarantine invalid ones, with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from skytally.operators.joins import filter_by_keys
from skytally.runtime.scratch import materialize
from skytally.schemas import ARRIVAL_FIELDS, FEED_FIELDS, build_schema
from skytally.sources.feed import (
    QUARANTINE_SCHEMA,
    as_flights,
    filter_invalid_lines,
    parse_feed_lines,
    filter_valid_records,
)
from skytally.sources.raw_zone import read_raw_zone, snapshot_id, write_raw_zone
from skytally.storage.tables import DailyTable
from skytally.streaming.job import StreamJob


class FeedArchiver(StreamJob):
    """Appends only lines that are not already in their snapshot partition or in quarantine.

    Spark's built-in file sink is also exactly-once, but only for readers that use its metadata log.
    That log would hide snapshots written to the same raw zone by batch jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_zone: str,
        fields: StructType = FEED_FIELDS,
    ):
        super().__init__(spark, root)
        self.raw_zone = raw_zone
        self.fields = fields
        self.flight_schema = build_schema(ARRIVAL_FIELDS, fields)
        self.quarantine = DailyTable(
            spark, f"{root}/quarantine", QUARANTINE_SCHEMA, "snapshot_ts"
        )

    def select(self, stream: DataFrame) -> DataFrame:
        parsed = parse_feed_lines(stream, self.fields)
        return parsed.withColumn("payload", expr("if(reason IS NULL, NULL, payload)"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize(batch_df)
        snapshot_times = materialize(parsed.select("snapshot_ts").distinct())
        days = self.quarantine.days_of(snapshot_times)
        if not days:
            return

        raw_zone_df = read_raw_zone(
            self.spark, self.raw_zone, min(days), max(days), self.flight_schema
        )
        archived = filter_by_keys(
            raw_zone_df, snapshot_times.select(snapshot_id().alias("snapshot_id"))
        )
        new_records = as_flights(filter_valid_records(parsed)).join(
            archived, ARRIVAL_FIELDS.names, "anti"
        )
        write_raw_zone(new_records, self.raw_zone, append=True)
        quarantined = self.quarantine.read(days)
        self.quarantine.append(
            filter_invalid_lines(parsed).join(quarantined, "line_id", "anti")
        )

    def inventory(self) -> DataFrame:
        """Count the archived and quarantined rows for each snapshot."""
        archived = read_raw_zone(self.spark, self.raw_zone, schema=self.flight_schema)
        quarantined = self.quarantine.read().select(snapshot_id(), lit(False))
        return (
            archived.selectExpr("snapshot_id", "true AS is_archived")
            .union(quarantined)
            .groupBy("snapshot_id")
            .agg(
                expr("count_if(is_archived) AS n_archived"),
                expr("count_if(NOT is_archived) AS n_quarantined"),
            )
        )
