"""Upserts of new feed records into the flight history and of new airport data into the lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.types import StructType

from skytally.operators.sightings import SIGHTING_KEY, sightings
from skytally.runtime.scratch import materialize, scratch_scope
from skytally.schemas import FEED_FIELDS, FLOAT, LONG, STRING, TIMESTAMP, build_schema
from skytally.storage.tables import DEFAULT_NUM_BUCKETS, DailyTable, Table

AIRPORT_LOOKUP_SCHEMA = build_schema(
    iata_code=STRING, latitude_deg=FLOAT, longitude_deg=FLOAT, continent=STRING
)


class FlightHistory:
    """Flight history table with one row per flight and snapshot.

    ``line_id`` identifies the last feed line merged into the row, if any, and ``outcome`` records
    the result of that merge: inserted, updated or unchanged. Replaying the line preserves both.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed_schema: StructType = FEED_FIELDS,
        n_buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        self._values = [name for name in feed_schema.names if name != "id"]
        schema = build_schema(
            build_schema(snapshot_ts=TIMESTAMP),
            feed_schema,
            outcome=STRING,
            line_id=LONG,
        )
        self.table = DailyTable(spark, path, schema, "snapshot_ts", "id", n_buckets)

    def start_from(self, flights_df: DataFrame) -> None:
        """Overwrite the history with the sightings in ``flights_df``."""
        latest_df = sightings(flights_df, *self._values).drop("record_id")
        self.table.overwrite(
            latest_df.selectExpr("*", "'unchanged' outcome", "bigint(NULL) line_id")
        )

    def merge(self, records_df: DataFrame) -> None:
        """Upsert the latest ingested record for each flight and snapshot.

        Only the buckets for the affected days and ids are read and rewritten.
        """
        key_cols = list(SIGHTING_KEY)
        value_struct = struct(*self._values)
        outcome = (
            when(col("stored").isNull(), "inserted")
            .when(col("stored.fields") != value_struct, "updated")
            .when(col("stored.line_id") == col("line_id"), col("stored.outcome"))
            .otherwise("unchanged")
        )
        self.table.recover()
        with scratch_scope():
            updates_df = materialize(
                sightings(records_df, *self._values, arrival="line_id")
            )
            affected_days = self.table.days_of(updates_df)
            row_struct = struct(value_struct.alias("fields"), "line_id", "outcome")
            existing_df = self.table.read(affected_days, updates_df).select(
                *key_cols, row_struct.alias("stored")
            )
            merged_df = (
                updates_df.join(existing_df, key_cols, "left")
                .withColumn("outcome", outcome)
                .drop("stored")
            )
            self.table.replace(merged_df, updates_df.select(*key_cols), affected_days)


class AirportLookup:
    """Airport lookup table. Codes are never deleted, since archived flights may reference them."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, build_schema(AIRPORT_LOOKUP_SCHEMA, outcome=STRING)
        )

    def start_from(self, airports_df: DataFrame) -> None:
        self.table.overwrite(
            airports_df.distinct().withColumn("outcome", lit("inserted"))
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert by IATA code: replace all rows for codes in ``updates_df`` and retain the rest.

        Each code's ``outcome`` is inserted, retained, unchanged or updated.
        """
        self.table.recover()
        existing_df = self.table.read().selectExpr(
            *AIRPORT_LOOKUP_SCHEMA.names, "false AS is_new"
        )
        entries_df = (
            existing_df.unionByName(updates_df.withColumn("is_new", lit(True)))
            .groupBy(*AIRPORT_LOOKUP_SCHEMA.names)
            .agg(expr("any(is_new) AS in_new"), expr("any(NOT is_new) AS in_old"))
        )
        outcome = expr("""CASE WHEN NOT any(in_old) THEN 'inserted'
                    WHEN NOT any(in_new) THEN 'retained'
                    WHEN every(in_old AND in_new) THEN 'unchanged'
                    ELSE 'updated' END AS outcome""")
        merged_df = entries_df.join(
            entries_df.groupBy("iata_code").agg(outcome), "iata_code"
        )
        self.table.rewrite(
            merged_df.filter("in_new OR outcome = 'retained'").drop("in_new", "in_old")
        )
