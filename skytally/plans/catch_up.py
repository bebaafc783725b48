"""Scheduled incremental batch job: each pass recomputes only the snapshots with new records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from skytally.functions.time import timestamp_literal
from skytally.plans.history import RUN, IndicatorHistory, compute_runs, flights_of_runs
from skytally.runtime.scratch import materialize, scratch_scope
from skytally.schemas import FLIGHTS_SCHEMA, INT, TIMESTAMP, build_schema
from skytally.sources.lookups import Lookups
from skytally.storage.tables import DailyTable

PROGRESS_SCHEMA = build_schema(pass_no=INT, received_up_to=TIMESTAMP)


class CatchUpJob:
    """Maintains an indicator history and a progress log. All state is stored under ``root``.

    The ``computed_in`` audit column records which pass wrote each row.
    """

    def __init__(
        self, spark: SparkSession, root: str, flight_schema: StructType = FLIGHTS_SCHEMA
    ):
        audit_fields = build_schema(computed_in=INT)
        self.history = IndicatorHistory(
            spark, f"{root}/history", flight_schema, audit_fields
        )
        self.progress = DailyTable(
            spark, f"{root}/progress", PROGRESS_SCHEMA, "received_up_to"
        )

    def run_pass(
        self,
        flights: DataFrame,
        lookups: Lookups,
        pass_no: int,
        received_before: datetime | None = None,
    ) -> None:
        """Fully recompute each snapshot that has records received after the watermark.

        While ingestion is in progress, set ``received_before`` to a time up to which the table is
        complete. The watermark is committed last, so the next pass retries an interrupted one.
        """
        if received_before is not None:
            flights = flights.filter(
                col("received_ts") < timestamp_literal(received_before)
            )
        max_received_ts = F.max("received_ts").alias("received_ts")
        with scratch_scope():
            pending_runs = (
                self._unseen(flights)
                .groupBy(col("snapshot_ts").alias(RUN))
                .agg(max_received_ts)
            )
            pending_runs = materialize(pending_runs)
            if pending_runs.isEmpty():
                return
            results = compute_runs(flights_of_runs(flights, pending_runs), lookups)
            pass_no_lit = lit(pass_no)
            tagged_results = {
                name: results[name].withColumn("computed_in", pass_no_lit)
                for name in results
            }
            self.history.store(tagged_results, pending_runs)
            self.progress.append(
                pending_runs.agg(pass_no_lit, max_received_ts).toDF(
                    *PROGRESS_SCHEMA.names
                )
            )

    def _unseen(self, flights: DataFrame) -> DataFrame:
        watermark = (
            self.progress.read().agg(unix_micros(F.max("received_up_to"))).first()[0]
        )
        if watermark is None:
            return flights
        return flights.filter(col("received_ts") > timestamp_micros(lit(watermark)))
