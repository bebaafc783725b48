"""Incremental refresh of the indicator history from new and late-arriving flight records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.plans.history import RUN, IndicatorHistory, compute_runs, flights_of_runs
from skytally.runtime import files
from skytally.runtime.scratch import materialize
from skytally.schemas import FLIGHTS_SCHEMA, STRING, TIMESTAMP, build_schema
from skytally.sources.feed import read_flights
from skytally.sources.lookups import Lookups
from skytally.storage.tables import DailyTable
from skytally.streaming.job import StreamJob

_RUN_FILES_SCHEMA = build_schema(**{RUN: TIMESTAMP}, file=STRING)


class IndicatorRefresh(StreamJob):
    """Refresh the indicator history from ``read_file_stream(spark, landing_path)``.

    A micro-batch only identifies which snapshots changed. These are recomputed from all their landed
    records, so flights are never copied and replays are idempotent. Source files must therefore stay
    in ``landing_path``. The job tracks each snapshot's files and never lists or opens any others.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing_path: str,
        lookups: Lookups,
        flight_schema: StructType = FLIGHTS_SCHEMA,
    ):
        super().__init__(spark, root)
        self.landing = landing_path
        self.lookups = lookups
        self.flight_schema = flight_schema
        self.history = IndicatorHistory(spark, f"{root}/history", flight_schema)
        self._files = DailyTable(spark, f"{root}/files_of_runs", _RUN_FILES_SCHEMA, RUN)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            f"snapshot_ts AS {RUN}", "_metadata.file_path AS file"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_files = materialize(batch_df.distinct())
        days = self._files.days_of(batch_files)
        if not days:
            return
        self._files.append(batch_files)
        changed_runs = batch_files.select(RUN).distinct()
        source_files = (
            self._files.read(days)
            .join(changed_runs, RUN, "semi")
            .select("file")
            .distinct()
        )
        # Safe to collect: Spark keeps a scan's file list on the driver anyway.
        paths = [files.to_literal_path(uri) for (uri,) in source_files.collect()]
        flights = read_flights(self.spark, paths, self.flight_schema)
        self.history.store(
            compute_runs(flights_of_runs(flights, changed_runs), self.lookups),
            changed_runs,
        )
