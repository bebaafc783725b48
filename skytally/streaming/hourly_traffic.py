"""Maintain exact hourly airborne record counts per airline despite duplicates or any late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from skytally.functions.time import utc_hour
from skytally.operators.cleaning import active_flights, routed_flights
from skytally.operators.enrich import with_airlines
from skytally.operators.joins import filter_by_keys
from skytally.runtime.scratch import materialize
from skytally.schemas import (
    FLIGHTS_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
    select_fields,
)
from skytally.storage.tables import DailyTable
from skytally.streaming.job import StreamJob

HOURLY_COUNTS_SCHEMA = build_schema(
    hour_ts=TIMESTAMP, airline_name=STRING, n_records=LONG, last_snapshot=TIMESTAMP
)

_AIRLINE_CODE_COLUMNS = ("airline_icao", "airline_iata")
_RECORDS_SCHEMA = build_schema(
    select_fields(FLIGHTS_SCHEMA, "record_id", "snapshot_ts", *_AIRLINE_CODE_COLUMNS),
    hour_ts=TIMESTAMP,
)


class HourlyAirlineTraffic(StreamJob):
    """Stores a few columns of every record and recomputes the hours affected by each micro-batch."""

    def __init__(self, spark: SparkSession, root: str, airlines: DataFrame):
        super().__init__(spark, root)
        self.airlines = airlines
        self.table = DailyTable(
            spark, f"{root}/hourly_counts", HOURLY_COUNTS_SCHEMA, "hour_ts"
        )
        self._records = DailyTable(
            spark, f"{root}/records", _RECORDS_SCHEMA, "snapshot_ts"
        )

    def select(self, stream: DataFrame) -> DataFrame:
        airborne = active_flights(routed_flights(stream))
        return airborne.withColumn("hour_ts", utc_hour("snapshot_ts")).select(
            *_RECORDS_SCHEMA.names
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        # A replayed batch only appends duplicates, which the distinct count ignores.
        self._records.append(batch_df)
        hours = materialize(batch_df.select("hour_ts").distinct())
        days = self.table.days_of(hours)
        affected_records = filter_by_keys(self._records.read(days), hours)
        self.table.replace(self._count(affected_records), hours, days)

    def _count(self, records: DataFrame) -> DataFrame:
        counts_by_code = records.groupBy("hour_ts", *_AIRLINE_CODE_COLUMNS).agg(
            count_distinct("record_id").alias("n"), F.max("snapshot_ts").alias("last")
        )
        return (
            with_airlines(counts_by_code, self.airlines)
            .select(*counts_by_code.columns, "airline_name")
            .filter("airline_name IS NOT NULL")
            .distinct()
            .groupBy("hour_ts", "airline_name")
            .agg(F.sum("n").alias("n_records"), F.max("last").alias("last_snapshot"))
        )
