"""Tests for table updates: flight and airport upserts, schema validation and the traffic mart."""

from datetime import date
from pathlib import Path

from skytally.operators.indicators import top_airline
from skytally.plans.gate import SchemaValidator
from skytally.plans.mart import TrafficMart
from skytally.plans.merge import AIRPORT_LOOKUP_SCHEMA, AirportLookup, FlightHistory
from skytally.schemas import FEED_LINES_SCHEMA
from skytally.storage.tables import DailyTable
from tests.support import (
    at,
    list_data_files,
    flight,
    frame,
    make_rows,
    collect_sorted_rows,
    make_lookups,
    stopping,
)


def test_interrupted_merge_can_be_retried_idempotently(spark, tmp_path):
    history = FlightHistory(spark, str(tmp_path / "history"))
    existing_rows = [
        flight("a", altitude=1),
        flight("b", altitude=1),
        flight("old", snapshot_ts=at(-9)),
    ]
    history.start_from(frame(spark, existing_rows))
    unaffected_files = list_data_files(tmp_path / "history/tech_day=2023-12-31")
    incoming_rows = [
        flight("a", altitude=2),
        flight("a"),
        flight("c", snapshot_ts=at(30), altitude=3),
    ]
    updates = frame(spark, incoming_rows).withColumnRenamed("record_id", "line_id")

    with stopping(
        DailyTable,
        "recover",
        when=lambda table: Path(f"{table.path}.journal/_due").exists(),
    ):
        history.merge(updates)
    for _ in range(2):
        history.merge(updates)
        assert collect_sorted_rows(
            history.table.read(), "id", "altitude", "outcome"
        ) == [
            ("a", None, "updated"),
            ("b", 1, "unchanged"),
            ("c", 3, "inserted"),
            ("old", None, "unchanged"),
        ]
    assert list_data_files(tmp_path / "history/tech_day=2023-12-31") == unaffected_files


def test_repeated_airport_merge_leaves_values_unchanged(spark, tmp_path):
    def make_airports(*rows):
        return frame(
            spark, make_rows("iata_code latitude_deg", *rows), AIRPORT_LOOKUP_SCHEMA
        )

    lookup = AirportLookup(spark, str(tmp_path / "airports"))
    lookup.start_from(
        make_airports(("GON", 1.0), ("SAM", None), ("TWO", 1.0), ("TWO", 2.0))
    )
    updates = make_airports(("NEW", 1.0), ("SAM", None), ("SAM", None), ("TWO", 2.0))
    lookup.merge(updates)
    merged = collect_sorted_rows(
        lookup.table.read(), "iata_code", "latitude_deg", "outcome"
    )
    assert merged == [
        ("GON", 1.0, "retained"),
        ("NEW", 1.0, "inserted"),
        ("SAM", None, "unchanged"),
        ("TWO", 2.0, "updated"),
    ]
    lookup.merge(updates)
    assert collect_sorted_rows(lookup.table.read(), "iata_code", "latitude_deg") == [
        r[:2] for r in merged
    ]


def test_reloading_file_replaces_its_staged_rows(spark, tmp_path):
    def make_feed_lines(*entries):
        rows = [
            (line_id, at(), file_name, payload)
            for line_id, (file_name, payload) in enumerate(entries)
        ]
        return frame(
            spark,
            make_rows("line_id snapshot_ts file_name payload", *rows),
            FEED_LINES_SCHEMA,
        )

    validator = SchemaValidator(spark, str(tmp_path / "staged"))
    valid = '{"id": "a"}'
    validator.load(
        make_feed_lines(("again", valid), ("Again", valid), ("spoilt", valid))
    )
    # This file is intentionally corrupt, so the load fails if it reads an unrelated partition.
    (tmp_path / "staged/tech_day=2020-01-01").mkdir()
    (tmp_path / "staged/tech_day=2020-01-01/part-0.parquet").write_text(
        "not a Parquet file"
    )
    report = validator.load(
        make_feed_lines(
            ("again", valid), ("again", ""), ("spoilt", valid), ("spoilt", "{}")
        )
    )
    assert collect_sorted_rows(report) == [
        ("again", 1, 0, None, True, 1),
        ("spoilt", 2, 1, 3, False, 0),
    ]
    assert collect_sorted_rows(
        validator.table.read([date(2024, 1, 1)]), "file_name"
    ) == [("Again",), ("again",)]


def test_mart_overwrites_daily_partitions_and_supports_indicator_queries(
    spark, tmp_path
):
    mart = TrafficMart(spark, str(tmp_path / "mart"))
    lookups = make_lookups(spark)
    mart.build(
        frame(spark, [flight("a", snapshot_ts=at(hour)) for hour in (0, 24, 48)]),
        lookups,
    )
    replacement_rows = [flight("a", snapshot_ts=at(24))] * 2 + [
        flight("a", "N/A", snapshot_ts=at(48))
    ]
    mart.build(frame(spark, replacement_rows), lookups)
    assert collect_sorted_rows(top_airline(mart.table.read(), by=["flight_day"])) == [
        (date(2024, 1, 1), "Alpha Air", 1),
        (date(2024, 1, 2), "Alpha Air", 2),
    ]
