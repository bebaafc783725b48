"""Tests that streaming matches batch results across micro-batch splits, failures and restarts."""

import os
import shutil
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from skytally.schemas import FEED_LINES_SCHEMA
from skytally.sources.raw_zone import read_raw_zone, write_raw_zone
from skytally.streaming import queries
from skytally.streaming.archive import FeedArchiver
from skytally.streaming.flight_state import AirportBalance, LatestFlightState
from skytally.streaming.hourly_traffic import HourlyAirlineTraffic
from skytally.streaming.job import read_file_stream
from skytally.streaming.refresh import IndicatorRefresh
from skytally.streaming.sessions import AircraftSessions
from tests.support import (
    at,
    list_data_files,
    flight,
    frame,
    make_rows,
    collect_sorted_rows,
    make_lookups,
    stopping,
    write_parquet,
)

# Maps each query to its job class, source table and final write operation in a micro-batch.
STREAMS = {
    "incremental_refresh": (IndicatorRefresh, "flights", "replace"),
    "stream_feed_to_raw_zone": (FeedArchiver, "feed_lines", "append"),
    "stream_hourly_airline_traffic": (HourlyAirlineTraffic, "flights", "replace"),
    "stream_latest_flight_state": (LatestFlightState, "flights", "replace"),
    "stream_aircraft_sessions": (AircraftSessions, "flights", "replace"),
    "stream_airport_balance": (AirportBalance, "flights", "replace"),
}


def write_ordered_batches(landing_dir: Path, *batches: list[dict]) -> None:
    """Write one file per batch, setting modification times to enforce processing order."""
    for rows in batches:
        file_index = len(list(landing_dir.glob("*.parquet")))
        os.utime(
            write_parquet(landing_dir / f"{file_index}.parquet", rows),
            (file_index + 1, file_index + 1),
        )


def read_one_file_per_trigger(spark, landing_dir: Path):
    return read_file_stream(spark, str(landing_dir), files_per_delivery=1)


def test_late_record_merges_two_sessions(spark, tmp_path):
    def make_batch(*hours):
        return [flight("a", snapshot_ts=at(hour), registration="R") for hour in hours]

    write_ordered_batches(
        tmp_path / "in", make_batch(21, 27, 30.01), make_batch(24, 27)
    )
    job = AircraftSessions(spark, str(tmp_path / "job"))
    job.drain(read_one_file_per_trigger(spark, tmp_path / "in"))
    sessions = spark.read.parquet(job.table.path)
    assert collect_sorted_rows(
        sessions, "session_start", "session_end", "n_snapshots"
    ) == [
        (at(21), at(27), 3),
        (at(30.01), at(30.01), 1),
    ]


def test_airport_balance_retracts_superseded_route(spark, tmp_path):
    write_ordered_batches(
        tmp_path / "in",
        [flight("a", "AAA", "BBB", at(23))],
        [flight("a", "AAA", "CCC", at(25))],
        [flight("a", "DDD", "EEE", at(24)), flight("a", "AAA", "", at(26))],
    )
    job = AirportBalance(spark, str(tmp_path / "job"))
    job.drain(read_one_file_per_trigger(spark, tmp_path / "in"))
    assert collect_sorted_rows(job.table.read(), "airport_iata", "balance") == [
        ("AAA", 1),
        ("CCC", -1),
    ]


def test_refresh_does_not_rewrite_unaffected_snapshots(spark, tmp_path):
    landing_dir = tmp_path / "in"
    job = IndicatorRefresh(
        spark, str(tmp_path / "job"), str(landing_dir), make_lookups(spark)
    )
    write_ordered_batches(landing_dir, [flight("a", snapshot_ts=at(1))])
    job.drain(read_file_stream(spark, job.landing))
    files_before = list_data_files(job.history.root)
    write_ordered_batches(
        landing_dir,
        [],
        [flight("a", snapshot_ts=at(2))],
        [flight("b", snapshot_ts=at(2))],
    )
    job.drain(read_one_file_per_trigger(spark, landing_dir))
    assert files_before.items() < list_data_files(job.history.root).items()
    assert collect_sorted_rows(job.history.read()["top_airline"], "nb_flights") == [
        (1,),
        (2,),
    ]


def test_single_row_upsert_rewrites_only_its_bucket(spark, tmp_path):
    job = LatestFlightState(spark, str(tmp_path), n_buckets=8)
    job.absorb(job.select(frame(spark, [flight(str(n)) for n in range(200)])), 0)
    files_before = list_data_files(job.table.path)
    job.absorb(job.select(frame(spark, [flight("7", altitude=1)])), 1)
    assert (
        len(files_before),
        len(files_before.items() - list_data_files(job.table.path).items()),
    ) == (8, 1)
    assert collect_sorted_rows(
        job.table.read().selectExpr("count(*)", "sum(altitude)")
    ) == [(200, 1)]


def test_stream_appends_to_snapshot_archived_by_batch_job(spark, tmp_path):
    raw_zone = str(tmp_path / "raw")
    write_raw_zone(frame(spark, [flight("early", record_id=1)]), raw_zone)
    # The second payload is intentionally truncated.
    payloads = ['{"id": "late"}', "{"]
    late_lines = [
        (n, "late.jsonl", at(12), at(20), payload)
        for n, payload in enumerate(payloads, start=1)
    ]
    write_parquet(
        tmp_path / "in/0.parquet",
        make_rows(" ".join(FEED_LINES_SCHEMA.names), *late_lines),
        FEED_LINES_SCHEMA,
    )
    job = FeedArchiver(spark, str(tmp_path / "job"), raw_zone)
    query = job.start(
        read_file_stream(spark, str(tmp_path / "in"), FEED_LINES_SCHEMA),
        every="1 second",
    )
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(read_raw_zone(spark, raw_zone), "id") == [
        ("early",),
        ("late",),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "file_name", "payload") == [
        ("late.jsonl", "{")
    ]


@pytest.mark.parametrize("writes_before_stop", [1, 2, 3])
def test_session_extended_into_next_day_recovers_from_interrupted_write(
    spark, tmp_path, writes_before_stop
):
    def make_batch(*hours):
        records = [
            flight("a", snapshot_ts=at(hour), registration="R") for hour in hours
        ]
        return job.select(frame(spark, records))

    job = AircraftSessions(spark, str(tmp_path))
    job.absorb(make_batch(22, 23), 0)
    write_counter = count(1)
    with stopping(
        DataFrameWriter,
        "parquet",
        after=True,
        when=lambda _, path, **__: path.startswith(job.root)
        and next(write_counter) == writes_before_stop,
    ):
        job.absorb(make_batch(24), 1)
    job.absorb(make_batch(24), 1)
    sessions = collect_sorted_rows(
        job.table.read(), "session_start", "session_end", "n_snapshots"
    )
    assert sessions == [(at(22), at(24), 3)]
