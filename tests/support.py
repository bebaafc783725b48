"""Test data builders and assertions that ignore row order."""

from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from skytally.schemas import (
    AIRLINES_SCHEMA,
    AIRPORTS_SCHEMA,
    DESTINATION,
    FLIGHTS_SCHEMA,
    ORIGIN,
    PLANES_SCHEMA,
)
from skytally.sources.lookups import Lookups

_record_id_counter = count(1)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(
        hours=hours, **timedelta_kwargs
    )


def flight(
    flight_id, origin="AAA", destination="BBB", snapshot_ts=None, **overrides
) -> dict:
    """Build an airborne Alpha Air flight record. ``record_id`` increments to model arrival order."""
    snapshot_ts = snapshot_ts or at(12)
    return {
        "record_id": next(_record_id_counter),
        "snapshot_ts": snapshot_ts,
        "received_ts": snapshot_ts + timedelta(minutes=1),
        "id": flight_id,
        ORIGIN: origin,
        DESTINATION: destination,
        "aircraft_code": "A100",
        "airline_icao": "ALP",
        "on_ground": 0,
        **overrides,
    }


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


# Routes follow the equator or a meridian, so one degree is 6373 * pi / 180 = 111.2298 km.
AIRPORT_ROWS = make_rows(
    "iata_code latitude_deg longitude_deg continent",
    ("AAA", "0", "0", "EU"),
    ("BBB", "0", "10", "EU"),
    ("CCC", "0", "-90", "NA"),
    ("DDD", "0", "-70", "NA"),
    ("EEE", "-90", "0", "AN"),
    ("FFF", None, "30", "AS"),
    ("GGG", "0", "40", None),
    (None, "0", "50", "EU"),
)
PLANE_ROWS = make_rows(
    "aircraft_name aircraft_code",
    ("Acme 100", "A100"),
    ("Acme 200", "A200"),
    ("Bolt 7", "B700"),
    ("Bolt 7 Cargo", "B700"),
    ("Comet 1", "C100"),
    ("Ghost 0", None),
)
AIRLINE_ROWS = make_rows(
    "airline_name airline_iata airline_icao airline_country",
    ("Alpha Air", "AA", "ALP", "France"),
    ("Beta Air", "BB", "BET", "France"),
    ("Beta Cargo", "BB", "BEC", "Canada"),
    ("Gamma Air", None, "GAM", "Canada"),
    ("Nocode Air", None, None, "Peru"),
)


def to_arrow_table(rows: list[dict], schema=FLIGHTS_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark, rows: list[dict], schema=FLIGHTS_SCHEMA) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def make_lookups(spark, airports=AIRPORT_ROWS, airlines=AIRLINE_ROWS) -> Lookups:
    return Lookups.from_tables(
        frame(spark, airports, AIRPORTS_SCHEMA),
        frame(spark, PLANE_ROWS, PLANES_SCHEMA),
        frame(spark, airlines, AIRLINES_SCHEMA),
    )


def write_parquet(path: Path, rows: list[dict], schema=FLIGHTS_SCHEMA) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a dataset directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    actual, expected = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    np.testing.assert_equal(_describe_columns(actual), _describe_columns(expected))
    np.testing.assert_equal(actual.num_rows, expected.num_rows, "number of rows")
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        mismatches = [pair for pair in pairs if pair[0] != pair[1]]
        assert not mismatches, f"{name}: {mismatches[:5]}"
    for name in float_columns:
        actual_col = actual[name]
        expected_col = expected[name]
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), name
        )
        np.testing.assert_allclose(
            actual_col.to_numpy(), expected_col.to_numpy(), 1e-7, 1e-11, err_msg=name
        )


def list_data_files(directory: Path) -> dict[str, int]:
    """Map data files under a directory to their mtimes, to detect which files a job modified."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")
    }


def list_run_files(history_root: str, hour: int, minute: int = 0) -> dict[str, int]:
    """Return data files and mtimes for one 2024-01-01 run across all indicator history tables."""
    all_files = list_data_files(history_root)
    run_files = {
        path: all_files[path]
        for path in all_files
        if f"2024-01-01/run=T{hour:02}{minute:02}" in path
    }
    assert run_files
    return run_files


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stored_bytes():
    """Record the size in bytes of each Parquet table written inside the block."""
    sizes = []
    original_write = DataFrameWriter.parquet

    def write_and_record_size(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        sizes.append(sum(part.stat().st_size for part in Path(path).rglob("*.parquet")))

    with patch.object(DataFrameWriter, "parquet", write_and_record_size):
        yield sizes


@contextmanager
def stopping(
    owner, method: str, *, after: bool = False, when=lambda *args, **kwargs: True
):
    """Inject a failure before or just after a call to ``owner.method``; assert the block raises it."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _describe_columns(table: pa.Table) -> list[str]:
    return [
        f"{field.name} {str(field.type).partition('[')[0]}" for field in table.schema
    ]
