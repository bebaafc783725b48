"""Daily traffic mart: the unranked, additive measures behind the indicators, for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.time import utc_day
from skytally.operators.enrich import enrich
from skytally.operators.indicators import aggregate_traffic
from skytally.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from skytally.sources.lookups import Lookups
from skytally.storage.tables import DailyTable

_KEY_FIELDS = build_schema(
    flight_day=DATE,
    airline_name=STRING,
    aircraft_name=STRING,
    origin_airport_continent=STRING,
    destination_airport_continent=STRING,
)
MART_SCHEMA = build_schema(
    _KEY_FIELDS, n_rows=LONG, n_active=LONG, n_measured=LONG, distance_sum=DOUBLE
)


class TrafficMart:
    """Daily aggregates that can be passed to indicator functions in place of enriched flights."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = DailyTable(spark, path, MART_SCHEMA, "flight_day")

    def build(self, flights: DataFrame, lookups: Lookups) -> None:
        """Overwrite the partition of each day in ``flights``, even if cleaning drops all its rows."""
        dated_flights = flights.withColumn("flight_day", utc_day("snapshot_ts"))
        days = self.table.days_of(dated_flights) if self.table.days() else ()
        self.table.overwrite_days(
            aggregate_traffic(enrich(dated_flights, lookups), _KEY_FIELDS.names), days
        )
