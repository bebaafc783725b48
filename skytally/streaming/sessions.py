"""Sessionization of aircraft activity. Late-arriving records can extend or merge sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, unix_micros

from skytally.functions.text import is_known
from skytally.functions.time import minutes_between
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import materialize
from skytally.schemas import LONG, STRING, TIMESTAMP, build_schema
from skytally.storage.tables import DEFAULT_NUM_BUCKETS, DailyTable
from skytally.streaming.job import StreamJob

SESSIONS_SCHEMA = build_schema(
    registration=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    n_snapshots=LONG,
    delivery_no=LONG,
)

_APPEARANCE_KEY = ["registration", "snapshot_ts"]
_APPEARANCES_SCHEMA = build_schema(
    registration=STRING, snapshot_ts=TIMESTAMP, delivery_no=LONG
)


class AircraftSessions(StreamJob):
    """Group aircraft activity into sessions separated by inactivity longer than ``gap``.

    A second table tracks the snapshots each aircraft has appeared in, to deduplicate across batches.
    Each new appearance starts as a single-snapshot session and is then merged with nearby sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: timedelta = timedelta(hours=3),
        n_buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        super().__init__(spark, root)
        self.gap = gap
        path = f"{root}/sessions"
        self.table = DailyTable(
            spark, path, SESSIONS_SCHEMA, "session_end", "registration", n_buckets
        )
        self._appearances = DailyTable(
            spark, f"{root}/appearances", _APPEARANCES_SCHEMA, "snapshot_ts"
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_known("registration")).select(*_APPEARANCE_KEY)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        appearances = materialize(batch_df.distinct())
        days = self._appearances.days_of(appearances)
        if not days:
            return
        existing_df = self._appearances.read(days).filter(
            col("delivery_no") != batch_id
        )
        unseen_df = appearances.join(existing_df, _APPEARANCE_KEY, "anti")
        new_df = materialize(
            unseen_df.withColumn("delivery_no", lit(batch_id).cast("long"))
        )
        self._appearances.append(new_df)

        self.table.recover()
        first_day = min(days) - timedelta(self.gap.days + 1)
        scan_days = {day for day in self.table.days() if day >= first_day}
        affected_df = (
            self._near(self.table.read(scan_days), new_df)
            if scan_days
            else self.table.read([])
        )
        replaced_keys = affected_df.select("registration", "session_start")
        self.table.replace(
            self._merged(affected_df, new_df, batch_id), replaced_keys, scan_days
        )

    def _near(self, sessions: DataFrame, appearances: DataFrame) -> DataFrame:
        """Return the sessions within ``gap`` of the time range of their aircraft's appearances."""
        time_ranges = appearances.groupBy(col("registration").alias("aircraft")).agg(
            F.min("snapshot_ts").alias("first"), F.max("snapshot_ts").alias("last")
        )
        join_conditions = [
            col("registration") == col("aircraft"),
            ~self._is_silence("session_end", "first"),
            ~self._is_silence("last", "session_start"),
        ]
        return materialize(
            sessions.join(broadcast_if_small(time_ranges), join_conditions, "semi")
        )

    def _is_silence(self, start: Column | str, end: Column | str) -> Column:
        return minutes_between(start, end) > self.gap / timedelta(minutes=1)

    def _merged(
        self, sessions: DataFrame, appearances: DataFrame, batch_id: int
    ) -> DataFrame:
        """Merge new appearances into the existing sessions.

        An aircraft has at most one row per snapshot here, which bounds its window partition size.
        """
        new_sessions = appearances.selectExpr(
            "registration",
            "snapshot_ts AS session_start",
            "snapshot_ts AS session_end",
            "NULL AS n_snapshots",
            "delivery_no",
        )
        aircraft_window = Window.partitionBy("registration").orderBy(
            unix_micros("session_start")
        )
        preceding_window = aircraft_window.rangeBetween(Window.unboundedPreceding, -1)
        previous_end = F.max("session_end").over(preceding_window)
        # On replay, a session that this batch already wrote includes the new appearances.
        n_snapshots = expr(f"""nvl(sum(n_snapshots), 0) + if(
                any(n_snapshots IS NOT NULL AND delivery_no = {batch_id}),
                0,
                count_if(n_snapshots IS NULL))""")
        return (
            sessions.unionByName(new_sessions)
            .withColumn("opens", self._is_silence(previous_end, "session_start"))
            .withColumn("session_no", count_if("opens").over(aircraft_window))
            .groupBy("registration", "session_no")
            .agg(
                F.min("session_start"),
                F.max("session_end"),
                n_snapshots,
                F.max("delivery_no"),
            )
            .drop("session_no")
            .toDF(*SESSIONS_SCHEMA.names)
        )
