"""Maintain each flight's latest state and the airport totals derived from its latest route."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from skytally.operators.cleaning import filter_known_routes
from skytally.operators.joins import filter_by_keys
from skytally.operators.ranking import latest_per_key
from skytally.runtime.scratch import materialize
from skytally.schemas import (
    DESTINATION,
    FLIGHTS_SCHEMA,
    LONG,
    ORIGIN,
    ROUTE,
    STRING,
    build_schema,
    select_fields,
)
from skytally.storage.tables import DEFAULT_NUM_BUCKETS, DailyTable, Table
from skytally.streaming.job import StreamJob

FLIGHT_ROUTE_SCHEMA = select_fields(
    FLIGHTS_SCHEMA, "id", "snapshot_ts", "record_id", *ROUTE
)
FLIGHT_STATE_SCHEMA = build_schema(
    FLIGHT_ROUTE_SCHEMA,
    select_fields(
        FLIGHTS_SCHEMA, "on_ground", "latitude", "longitude", "altitude", "ground_speed"
    ),
)
AIRPORT_TOTALS_SCHEMA = build_schema(
    airport_iata=STRING,
    nb_departures=LONG,
    nb_arrivals=LONG,
    balance=LONG,
    delivery_no=LONG,
)

_RECENCY_COLUMNS = ("snapshot_ts", "record_id")


@dataclass(frozen=True)
class _Upsert:
    """A micro-batch upsert into a table keyed by flight: ``newer`` replaces ``outdated``."""

    table: DailyTable
    newer: DataFrame
    outdated: DataFrame

    @classmethod
    def plan(cls, table: DailyTable, batch_df: DataFrame) -> "_Upsert":
        """Compare each flight's latest record in ``batch_df`` with its existing row."""
        table.recover()
        incoming = materialize(latest_per_key(batch_df, ["id"], _RECENCY_COLUMNS))
        if not table.days():
            return cls(table, incoming, table.read())
        existing = materialize(
            filter_by_keys(table.read(keys=incoming), incoming.select("id"))
        )
        recency = struct(*_RECENCY_COLUMNS)
        joined = incoming.join(
            existing.select("id", recency.alias("stored")), "id", "left"
        )
        is_newer = col("stored").isNull() | (recency > col("stored"))
        newer = materialize(joined.filter(is_newer).drop("stored"))
        return cls(table, newer, existing.join(newer, "id", "semi"))

    def apply(self) -> None:
        days = self.table.days_of(self.outdated)
        self.table.replace(self.newer, self.outdated.select("id"), days)


class LatestFlightState(StreamJob):
    """Maintains one row per flight, partitioned by latest snapshot day and bucketed by ID."""

    def __init__(
        self, spark: SparkSession, root: str, n_buckets: int = DEFAULT_NUM_BUCKETS
    ):
        super().__init__(spark, root)
        path = f"{root}/flight_state"
        self.table = DailyTable(
            spark, path, FLIGHT_STATE_SCHEMA, "snapshot_ts", "id", n_buckets
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.filter("id IS NOT NULL").select(*FLIGHT_STATE_SCHEMA.names)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        _Upsert.plan(self.table, batch_df).apply()


class AirportBalance(StreamJob):
    """Counts departures and arrivals per airport, retracting old counts when a route changes."""

    def __init__(
        self, spark: SparkSession, root: str, n_buckets: int = DEFAULT_NUM_BUCKETS
    ):
        super().__init__(spark, root)
        self.table = Table(spark, f"{root}/airport_totals", AIRPORT_TOTALS_SCHEMA)
        path = f"{root}/routes"
        self._routes = DailyTable(
            spark, path, FLIGHT_ROUTE_SCHEMA, "snapshot_ts", "id", n_buckets
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return (
            filter_known_routes(stream)
            .filter("id IS NOT NULL")
            .select(*FLIGHT_ROUTE_SCHEMA.names)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update totals atomically, then routes. Storing the batch ID makes retries idempotent."""
        upsert = _Upsert.plan(self._routes, batch_df)
        self.table.recover()
        current_totals = self.table.read()
        if current_totals.filter(col("delivery_no") == batch_id).isEmpty():
            departures = F.sum("nb_departures")
            arrivals = F.sum("nb_arrivals")
            self.table.rewrite(
                current_totals.select("airport_iata", "nb_departures", "nb_arrivals")
                .union(_to_movement_deltas(upsert.newer, 1))
                .union(_to_movement_deltas(upsert.outdated, -1))
                .groupBy("airport_iata")
                .agg(
                    departures,
                    arrivals,
                    departures - arrivals,
                    lit(batch_id).cast("long"),
                )
                .toDF(*AIRPORT_TOTALS_SCHEMA.names)
                .filter("nb_departures > 0 OR nb_arrivals > 0")
            )
        upsert.apply()


def _to_movement_deltas(routes: DataFrame, sign: int) -> DataFrame:
    return routes.selectExpr(f"stack(2, {ORIGIN}, {sign}, 0, {DESTINATION}, 0, {sign})")
