"""Tests for the CSV raw zone, its compaction and the legacy archive import."""

import math
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import expr

from skytally.plans.compaction import CompactedHistory
from skytally.schemas import FLIGHTS_SCHEMA, STRING, build_schema
from skytally.sources.legacy_archive import (
    import_legacy_archive,
    read_legacy_archive,
    with_archived_row_counts,
)
from skytally.sources.raw_zone import read_raw_zone, write_raw_zone
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    flight,
    frame,
    collect_sorted_rows,
)

NOON_PARTITION = "tech_year=2024/tech_month=2024-01/tech_day=2024-01-01/snapshot_id=20240101120000000"


def test_round_trip_preserves_all_values(spark, tmp_path):
    texts = [None, "", "NaN", "N/A", "\\N", "null", "007"]
    texts += ["".join(chars) for chars in product('";\\\n\r \0#é', repeat=3)]
    numbers = [None, math.nan, math.inf, -math.inf, 5e-324, 0.1 + 0.2]
    schema = build_schema(FLIGHTS_SCHEMA, remark=STRING)
    rows = [
        flight(
            text,
            snapshot_ts=at(microseconds=n % 3),
            latitude=numbers[n % 6],
            remark=text,
        )
        for n, text in enumerate(texts)
    ]
    write_raw_zone(frame(spark, rows, schema), str(tmp_path))
    archived_df = read_raw_zone(spark, str(tmp_path), schema=schema)
    assert_same_rows(archived_df.select(*schema.names), frame(spark, rows, schema))


def test_partitions_are_zero_padded_utc_and_files_have_header(spark, tmp_path):
    november = at().replace(month=11, day=1)
    rows = [
        flight("a"),
        flight("b", snapshot_ts=at(24 * 10)),
        flight("c", snapshot_ts=november),
    ]
    write_raw_zone(frame(spark, rows), str(tmp_path))
    (file,) = (tmp_path / NOON_PARTITION).glob("*.csv")
    assert file.read_text().splitlines()[0] == ";".join(FLIGHTS_SCHEMA.names)
    assert collect_sorted_rows(
        read_raw_zone(spark, str(tmp_path)), "id", "tech_month", "snapshot_id"
    )[1:] == [
        ("b", "2024-01", "20240111000000000"),
        ("c", "2024-11", "20241101000000000"),
    ]


def test_snapshot_overwrites_only_its_own_partition(spark, tmp_path):
    write_raw_zone(
        frame(spark, [flight("noon"), flight("old", snapshot_ts=at(13))]), str(tmp_path)
    )
    noon_files = list_data_files(tmp_path / NOON_PARTITION)
    write_raw_zone(frame(spark, [flight("new", snapshot_ts=at(13))]), str(tmp_path))
    assert collect_sorted_rows(read_raw_zone(spark, str(tmp_path)), "id") == [
        ("new",),
        ("noon",),
    ]
    assert list_data_files(tmp_path / NOON_PARTITION) == noon_files


def test_large_snapshot_is_split_unless_single_file_is_requested(spark, tmp_path):
    single_row_df = frame(spark, [flight("a")])
    flights = single_row_df.withColumn(
        "record_id", expr("explode(sequence(1L, 200000L))")
    )
    write_raw_zone(flights, str(tmp_path / "split"))
    write_raw_zone(flights, str(tmp_path / "single"), one_file_per_snapshot=True)
    assert len(list_data_files(tmp_path / "split")) > 1
    assert len(list_data_files(tmp_path / "single")) == 1


def test_skewed_snapshot_is_salted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("skytally.sources.raw_zone._SMALLEST_SLICE", 10)
    records = [flight(str(n)) for n in range(300)] + [
        flight("other", snapshot_ts=at(13))
    ] * 5
    write_raw_zone(frame(spark, records), str(tmp_path))
    assert (
        len(list_data_files(tmp_path)) - 1
        == len(list_data_files(tmp_path / NOON_PARTITION))
        > 4
    )
    archived_df = read_raw_zone(spark, str(tmp_path)).select(*FLIGHTS_SCHEMA.names)
    assert_same_rows(archived_df, frame(spark, records))


def test_write_rejects_record_without_snapshot_ts(spark, tmp_path):
    with pytest.raises(Exception, match="without snapshot_ts"):
        write_raw_zone(frame(spark, [{"id": "a"}]), str(tmp_path))


def test_date_range_prunes_partitions(spark, tmp_path):
    root = str(tmp_path)
    rows = [flight(str(day), snapshot_ts=at(days=day - 1)) for day in (1, 2, 3)]
    write_raw_zone(frame(spark, rows), root)
    second_day = date(2024, 1, 2)
    single_day_df = read_raw_zone(spark, root, second_day, second_day)
    assert ["tech_day=2024-01-02" in file for file in single_day_df.inputFiles()] == [
        True
    ]
    assert collect_sorted_rows(
        read_raw_zone(spark, root, first_day=second_day), "id"
    ) == [("2",), ("3",)]
    assert collect_sorted_rows(
        read_raw_zone(spark, root, last_day=second_day), "id"
    ) == [("1",), ("2",)]
    assert_same_rows(
        read_raw_zone(spark, root, date(2030, 1, 1)), single_day_df.limit(0)
    )


def test_added_column_is_null_in_older_files(spark, tmp_path):
    schema = build_schema(FLIGHTS_SCHEMA, remark=STRING)
    write_raw_zone(frame(spark, [flight("old")]), str(tmp_path))
    evolved_df = frame(
        spark, [flight("new", snapshot_ts=at(13), remark="hello")], schema
    )
    write_raw_zone(evolved_df.select(*reversed(schema.names)), str(tmp_path))
    archived_df = read_raw_zone(spark, str(tmp_path), schema=schema)
    assert collect_sorted_rows(archived_df, "id", "remark") == [
        ("new", "hello"),
        ("old", None),
    ]


def test_extra_columns_are_resolved_by_file_header(spark, tmp_path):
    for hour, column in enumerate(["receiver", "remark", "undeclared"]):
        records = [flight(column, snapshot_ts=at(hour), **{column: "x"})]
        write_raw_zone(
            frame(spark, records, build_schema(FLIGHTS_SCHEMA, **{column: STRING})),
            str(tmp_path),
        )
    schema = build_schema(FLIGHTS_SCHEMA, receiver=STRING, remark=STRING)
    archived_df = read_raw_zone(spark, str(tmp_path), schema=schema)
    assert collect_sorted_rows(
        archived_df, "id", "receiver", "remark", "tech_year"
    ) == [
        ("receiver", "x", None, 2024),
        ("remark", None, "x", 2024),
        ("undeclared", None, None, 2024),
    ]


def test_read_fails_on_malformed_value(spark, tmp_path):
    (tmp_path / NOON_PARTITION).mkdir(parents=True)
    # The altitude is intentionally malformed.
    (tmp_path / NOON_PARTITION / "part-0.csv").write_text("id;altitude\na;35x00\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_raw_zone(spark, str(tmp_path)).collect()


def test_compaction_overwrites_only_selected_days_and_preserves_raw_zone(
    spark, tmp_path
):
    raw_zone = tmp_path / "raw"
    rows = [flight("a", snapshot_ts=at(hour)) for hour in range(20, 28)]
    write_raw_zone(frame(spark, rows + rows[:1]), str(raw_zone))
    raw_files = list_data_files(raw_zone)
    history = CompactedHistory(spark, str(tmp_path / "history"))
    history.compact(str(raw_zone))
    first_day_files = list_data_files(tmp_path / "history/tech_day=2024-01-01")
    history.compact(str(raw_zone), first_day=date(2024, 1, 2))

    assert len(first_day_files) == 1
    assert list_data_files(tmp_path / "history/tech_day=2024-01-01") == first_day_files
    assert list_data_files(raw_zone) == raw_files
    assert collect_sorted_rows(history.summary()) == [
        ("2024-01-01", 5, 4, 4, at(20), at(23)),
        ("2024-01-02", 4, 4, 4, at(24), at(27)),
    ]


def legacy_folder(root, time_digits, position_ts, month=1, day=1):
    """Write a synthetic 2024 snapshot in the legacy layout, with two identical records."""
    day_partition = (
        f"tech_year=2024/tech_month=2024-{month}/tech_day=2024-{month}-{day}"
    )
    snapshot_dir = root / day_partition / f"flights2024{month}{day}{time_digits}.csv"
    snapshot_dir.mkdir(parents=True)
    record = f'N/A;"a;\\"b\\"";f{time_digits};AA1;{int(position_ts.timestamp()) if position_ts else ""};x\n'
    (snapshot_dir / "part-0.csv").write_text(
        "altitude;callsign;id;number;time;zone\n" + record * 2
    )


def test_legacy_snapshot_times_are_disambiguated_by_position_timestamps(
    spark, tmp_path
):
    legacy_dir = tmp_path / "legacy"
    raw_zone = str(tmp_path / "raw")
    legacy_folder(legacy_dir, "23595999", None)
    legacy_folder(legacy_dir, "130257", at(13, seconds=20))
    legacy_folder(legacy_dir, "130258", at(1, minutes=30, seconds=1))
    legacy_folder(legacy_dir, "11111", None)
    legacy_folder(legacy_dir, "99999999", at(1))
    for _ in range(2):
        report = import_legacy_archive(spark, str(legacy_dir), raw_zone)

    reconciliation_df = with_archived_row_counts(report, raw_zone)
    assert collect_sorted_rows(
        reconciliation_df, "snapshot_id", "dated_by", "n_rows", "n_archived"
    ) == [
        (None, "nothing", 2, 0),
        ("20240101010101110", "guess", 2, 2),
        ("20240101013002580", "positions", 2, 2),
        ("20240101130025070", "positions", 2, 2),
        ("20240101235959990", "name", 2, 2),
    ]
    archived_df = read_raw_zone(
        spark, raw_zone, schema=build_schema(FLIGHTS_SCHEMA, zone=STRING)
    )
    values = collect_sorted_rows(
        archived_df, "altitude", "callsign", "flight_number", "zone"
    )
    assert values == [(None, 'a;"b"', "AA1", "x")] * 8
    record_ids = {
        record_id for (record_id,) in collect_sorted_rows(archived_df, "record_id")
    }
    assert len(record_ids) == 4 and max(record_ids) < 0


def test_legacy_paths_are_parsed_in_writer_time_zone_across_dst_end(spark, tmp_path):
    dst_ts = at(minutes=59, seconds=58).replace(month=10, day=27)
    standard_ts = at(1, minutes=59, seconds=59).replace(month=10, day=27)
    legacy_folder(tmp_path / "legacy", "0000", None)
    legacy_folder(tmp_path / "legacy", "259580", dst_ts, month=10, day=27)
    legacy_folder(tmp_path / "legacy", "259590", standard_ts, month=10, day=27)
    report = import_legacy_archive(
        spark, str(tmp_path / "legacy"), str(tmp_path / "raw"), time_zone="Europe/Paris"
    )
    assert collect_sorted_rows(report, "snapshot_ts") == [
        (at(-1),),
        (dst_ts,),
        (standard_ts,),
    ]


def test_legacy_reader_handles_schema_drift(spark, tmp_path):
    legacy_folder(tmp_path, "0000", None)
    (first_part,) = tmp_path.rglob("part-*")
    first_part.with_name("part-1.csv").write_text("squawk;id;receiver\n0017;later;r\n")
    first_part.with_name("part-2.csv").touch()
    legacy_df = read_legacy_archive(spark, str(tmp_path))
    assert collect_sorted_rows(legacy_df, "id", "squawk", "zone", "receiver")[1:] == [
        ("f0000", None, "x", None),
        ("later", "0017", None, "r"),
    ]
