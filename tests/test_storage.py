"""Tests for tables and scratch directories, including recovery from interrupted writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from skytally.runtime.scratch import materialize, create_scratch_dir, scratch_scope
from skytally.schemas import (
    DATE,
    LONG,
    STRING,
    SchemaMismatchError,
    enforce_schema,
    build_schema,
)
from skytally.storage.tables import DailyTable, Table
from tests.support import (
    list_data_files,
    frame,
    collect_sorted_rows,
    stopping,
    write_parquet,
)

SCHEMA = build_schema(key=STRING, day=DATE, value=LONG)


@pytest.fixture
def rows(spark):
    def make_df(*entries):
        records = [
            {"key": k, "day": date(2024, 1, day), "value": v} for k, day, v in entries
        ]
        return frame(spark, records, SCHEMA)

    return make_df


@pytest.fixture
def table(spark, tmp_path, rows):
    table = DailyTable(spark, str(tmp_path / "table"), SCHEMA, "day")
    table.append(rows(("a", 1, 0), ("b", 1, 0), ("c", 2, 0), ("d", 3, 0)))
    return table


def content(rows):
    return [
        (key, day.day, value)
        for key, day, value in collect_sorted_rows(rows, *SCHEMA.names)
    ]


def change_is_due(table):
    return Path(f"{table.path}.journal/_due").exists()


def test_replace_rewrites_only_affected_partitions(spark, table, rows):
    table.append(rows(("f", 5, 0)))
    unaffected_files = list_data_files(f"{table.path}/tech_day=2024-01-05")
    updates = rows(("a", 1, 1), ("c", 3, 1), ("e", 4, 1))
    table.replace(updates, updates.select("key"))

    expected = [
        ("a", 1, 1),
        ("b", 1, 0),
        ("c", 3, 1),
        ("d", 3, 0),
        ("e", 4, 1),
        ("f", 5, 0),
    ]
    assert content(table.read()) == expected
    assert content(spark.read.parquet(table.path)) == expected
    assert list_data_files(f"{table.path}/tech_day=2024-01-05") == unaffected_files


def test_replace_without_matching_keys_preserves_existing_files(table, rows):
    files_before = list_data_files(table.path)
    updates = rows(("x", 1, 1))
    table.replace(updates, updates.select("key"))
    assert files_before.items() < list_data_files(table.path).items()


def test_replace_interrupted_after_deleting_old_files_loses_no_data(spark, table, rows):
    updates = rows(("a", 1, 1), ("e", 4, 1))
    with stopping(DailyTable, "recover", when=change_is_due):
        table.replace(updates, updates.select("key"))
    rows().write.parquet(f"{table.path}/tech_day=2024-01-01", mode="overwrite")
    assert content(table.read([date(2024, 1, 1)])) == [("a", 1, 1), ("b", 1, 0)]

    table.replace(updates, updates.select("key"))
    expected = [("a", 1, 1), ("b", 1, 0), ("c", 2, 0), ("d", 3, 0), ("e", 4, 1)]
    assert content(spark.read.parquet(table.path)) == expected


def test_overwrite_days_clears_listed_partitions_without_new_rows(table, rows):
    table.overwrite_days(rows(("x", 1, 1)), [date(2024, 1, 2)])
    assert content(table.read()) == [("d", 3, 0), ("x", 1, 1)]


def test_append_does_not_commit_orphaned_files_from_failed_append(table, rows):
    task_dir = Path(table.path, "_temporary/0/task_202401010000_0001_m_000000")
    orphaned_rows = [{"key": "left over", "day": date(2024, 1, 5)}]
    write_parquet(
        task_dir / "tech_day=2024-01-05/part-0.parquet", orphaned_rows, SCHEMA
    )
    table.append(rows(("e", 5, 1)))
    assert content(table.read([date(2024, 1, 5)])) == [("e", 5, 1)]


def test_recover_completes_interrupted_table_rewrite(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "table"), SCHEMA)
    assert table.read().isEmpty()
    table.overwrite(rows(("a", 1, 1)))
    with stopping(Table, "recover"):
        table.rewrite(table.read().union(rows(("b", 1, 2))))
    with pytest.raises(RuntimeError, match="unfinished"):
        table.rewrite(table.read())
    table.recover()
    assert content(spark.read.parquet(table.path)) == [("a", 1, 1), ("b", 1, 2)]


@pytest.mark.parametrize(
    "columns",
    [
        ["key", "day"],
        ["key", "day", "value", "1 AS surplus"],
        ["key", "day", "value", "value"],
        ["key", "day", "int(value) AS value"],
    ],
)
def test_enforce_schema_rejects_mismatched_columns(rows, columns):
    with pytest.raises(SchemaMismatchError):
        enforce_schema(rows().selectExpr(*columns), SCHEMA)


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    unscoped_dir = create_scratch_dir(spark)
    with scratch_scope():
        scoped_dir = create_scratch_dir(spark)
        materialized = materialize(spark.range(3))
        assert all(
            spark.conf.get("spark.checkpoint.dir") in file
            for file in materialized.inputFiles()
        )
    assert Path(unscoped_dir).exists() and not Path(scoped_dir).exists()


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
