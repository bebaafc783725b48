"""End-to-end tests that run jobs through the CLI with file inputs, as a scheduler would."""

import json
import re
import shutil

import pyarrow.parquet as pq
import pytest

from skytally.cli import main
from skytally.plans.catalog import indicator_schemas
from skytally.schemas import FEED_FIELDS, FLIGHTS_SCHEMA, STRING, build_schema
from skytally.sources.raw_zone import read_raw_zone
from tests.support import at, flight, collect_sorted_rows, write_parquet


@pytest.fixture
def lookup_options(awkward_dir, tmp_path):
    options = []
    for name in ("airport", "plane", "airline"):
        lines = pq.read_table(f"{awkward_dir}/{name}_lines.parquet")[
            "line_text"
        ].to_pylist()
        (tmp_path / f"{name}s.csv").write_text("\n".join(lines), encoding="utf-8")
        options.append(f"--{name}s={tmp_path}/{name}s.csv")
    return options


def test_etl_archives_all_records_and_writes_indicator_tables(
    spark, tmp_path, lookup_options
):
    records = [flight("a"), flight("b"), flight("no route", "N/A")]
    json_lines = [
        json.dumps({name: r.get(name) for name in FEED_FIELDS.names}) for r in records
    ]
    (tmp_path / "feed.jsonl").write_text("\n".join(json_lines))
    feed_options = [
        f"--flights={tmp_path}/feed.jsonl",
        "--format=json",
        "--at=2024-01-01T13:00",
    ]
    output_options = [f"--raw-zone={tmp_path}/raw", f"--indicators={tmp_path}/out"]
    assert main(["etl", *feed_options, *lookup_options, *output_options], spark) == 0

    assert (
        collect_sorted_rows(read_raw_zone(spark, f"{tmp_path}/raw"), "snapshot_ts")
        == [(at(13),)] * 3
    )
    for name, schema in indicator_schemas().items():
        assert spark.read.parquet(f"{tmp_path}/out/{name}").schema == schema
    # The destination appears twice in the airport lookup, so the join doubles the flight count.
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/top_airline")) == [
        ("Alpha Air", 4)
    ]
    assert spark.catalog.listTables() == []

    assert (
        main(["compact", output_options[0], f"--target={tmp_path}/compact"], spark) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/compact").count() == 3


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "flight_legs" in capsys.readouterr().out
    path_options = [f"--data={awkward_dir}", f"--output={tmp_path}"]
    assert main(["query", "flight_legs", *path_options], spark) == 0
    assert not spark.read.parquet(f"{tmp_path}/results/flight_legs").isEmpty()


def test_missing_input_path_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        main(
            ["compact", f"--raw-zone={tmp_path}/typo", f"--target={tmp_path}/out"],
            spark,
        )


def test_extra_feed_columns_pass_through(spark, awkward_dir, tmp_path):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    schema = build_schema(FLIGHTS_SCHEMA, receiver=STRING)
    write_parquet(data_dir / "flights.parquet", [flight("a", receiver="r1")], schema)
    for name in ("longest_active_flight", "raw_zone_archive"):
        assert (
            main(["query", name, f"--data={data_dir}", f"--output={tmp_path}"], spark)
            == 0
        )
    compact_args = [
        "compact",
        f"--raw-zone={tmp_path}/raw_zone",
        f"--target={tmp_path}/compact",
    ]
    assert main(["--extra-fields=receiver STRING", *compact_args], spark) == 0

    for output in ("results/longest_active_flight", "compact"):
        assert set(
            collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{output}"), "receiver")
        ) == {("r1",)}
