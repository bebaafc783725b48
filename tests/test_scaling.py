"""Scalability tests: physical query plans and data skew handling."""

import random
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lead, spark_partition_id

from skytally.analytics import airspace
from skytally.analytics.airspace import ProximityConfig, close_aircraft
from skytally.cli import discover_queries
from skytally.operators import joins, queries
from skytally.operators.indicators import compute_all_indicators
from skytally.operators.joins import filter_by_keys, tiled_join
from skytally.operators.sequence import with_next_row
from skytally.plain_sql import load_statement
from skytally.runtime import broadcast
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import materialize
from skytally.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb,
    flight,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    stored_bytes,
    write_parquet,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_enrichment_uses_broadcast_hash_joins_and_no_python_udfs(spark, sample_dir):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_physical_plan(queries.enriched_flights(spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    for slow_operator in ("NestedLoop", "Cartesian", "SortMergeJoin", "Python"):
        assert slow_operator not in plan


def test_longest_flights_are_selected_before_model_and_airline_joins(spark, sample_dir):
    join_lines = [
        line
        for line in get_physical_plan(
            queries.longest_active_flight(spark, sample_dir)
        ).splitlines()
        if "Join" in line
    ]
    assert ["LeftSemi" in line for line in join_lines] == [False] * 3 + [True] + [
        False
    ] * 2


def test_dedupe_sightings_uses_single_scan_and_no_join(spark, sample_dir):
    plan = get_physical_plan(queries.dedupe_sightings(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )


def test_only_longest_flight_indicator_rescans_flights_after_summary(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    results = compute_all_indicators(dataset.flights(), dataset.lookups())
    rescanning_indicators = [
        name for name in results if "flights.parquet" in str(results[name].inputFiles())
    ]
    assert rescanning_indicators == ["longest_active_flight"]


@pytest.mark.parametrize("name", ["close_aircraft", "twin_flights", "unusual_tracks"])
def test_query_cleans_up_intermediate_checkpoints(spark, awkward_dir, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*"))
    discover_queries()[name](spark, awkward_dir)
    assert len(set(checkpoint_dir.glob("*")) - existing_paths) == 1


def test_indicator_scans_flights_once_with_predicate_pushdown_and_column_pruning(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(queries.top_airline(spark, sample_dir))
    (scan,) = [line for line in plan.splitlines() if "flights.parquet" in line]
    assert "EqualTo(on_ground,0)" in scan.partition("PushedFilters")[2]
    assert "callsign" not in scan and "latitude" not in scan
    assert "ATAN2" not in plan


@pytest.mark.parametrize(
    ("n_rows", "width", "fits"),
    [(10**3, 1, True), (500_000, 1, True), (500_000, 400, False), (10**9, 1, False)],
)
def test_broadcasts_only_within_size_limit(spark, n_rows, width, fits):
    df = spark.range(n_rows).selectExpr("id", f"repeat('x', {width}) AS text")
    assert is_broadcast(spark, df) == fits


def is_broadcast(spark, df) -> bool:
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_physical_plan(spark.range(10**10).join(broadcast_if_small(df), "id"))
    return "Broadcast" in plan


def test_small_file_is_not_broadcast_if_decompressed_size_exceeds_limit(
    spark, tmp_path
):
    path = str(tmp_path / "side")
    for width, fits in [(1, True), (2000, False)]:
        df = spark.range(100_000).selectExpr(
            "id % 2 AS id", f"repeat('x', {width}) AS text"
        )
        df.write.parquet(path, mode="overwrite")
        assert is_broadcast(spark, spark.read.parquet(path)) == fits


def test_exploded_dataframe_over_size_limit_is_not_broadcast(spark):
    exploded_df = materialize(spark.range(100)).selectExpr(
        "id", "explode(sequence(1, 30000)) AS copy"
    )
    assert not is_broadcast(spark, exploded_df)


def test_lookup_size_is_cached(spark, sample_dir, monkeypatch):
    queries.enriched_flights(spark, sample_dir)
    monkeypatch.setattr(
        broadcast, "_bytes_in_memory", lambda df: pytest.fail("measured again")
    )
    queries.top_airline(spark, sample_dir)


def test_filter_by_keys_pushes_down_range_predicates(spark, sample_dir):
    flights = Dataset(spark, sample_dir).flights()
    for column in ("id", "snapshot_ts"):
        keys_df = materialize(
            flights.filter("record_id BETWEEN 500 AND 600").select(column)
        )
        filtered_df = filter_by_keys(flights, keys_df)
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            assert f"GreaterThanOrEqual({column}," in get_physical_plan(filtered_df)
        assert_same_rows(
            filtered_df, flights.join(keys_df, column, "semi").select(*flights.columns)
        )
        assert filter_by_keys(flights, keys_df.limit(0)).isEmpty()


def test_outlier_keys_do_not_widen_scan_ranges(spark):
    keys_df = spark.range(500_000, 501_000).union(spark.range(0, 10**6, 999_999))
    ranges = joins._compute_covering_ranges(
        keys_df.selectExpr("lpad(id, 6, '0') AS id")
    )
    n_covered_keys = sum(
        upper.cast("long") - lower.cast("long") + 1 for lower, upper in ranges
    )
    assert collect_sorted_rows(spark.range(1).select(n_covered_keys)) == [(1002,)]


@pytest.mark.parametrize(("n_left", "n_right"), [(300, 300), (600, 15), (15, 600)])
def test_tiled_join_distributes_skewed_key_and_matches_plain_join(
    spark, n_left, n_right
):
    left = spark.range(700).selectExpr(
        f"if(id < {n_left}, 0, id) AS key", "id % 290 AS a"
    )
    right = spark.range(700).selectExpr(
        f"if(id < {n_right}, 0, id) AS key", "id % 290 AS b"
    )
    joined_df = tiled_join(left, right, ["key"], tile_rows=20)
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert_same_rows(joined_df, left.join(right, "key"))


def test_with_next_row_matches_lead_over_single_window(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 400) AS key", "pmod(hash(id), 20) AS time"
    )
    result = with_next_row(df, "key", "time", "id", ["id"]).withColumn(
        "next", col("next.id")
    )
    expected_next_id = lead("id").over(Window.partitionBy("key").orderBy("time", "id"))
    assert_same_rows(result, df.withColumn("next", expected_next_id))


def test_close_aircraft_matches_brute_force_in_dense_airspace(spark, tmp_path):
    """Check nested clusters at (0, 0), on the antimeridian and around the North Pole."""
    rng = random.Random(3)

    def sample_position_near(latitude, longitude):
        spread = rng.choice([0, 0.0005, 0.01, 0.01, 0.1, 0.1])
        lon_offset = rng.uniform(-spread, spread) * (1800 if latitude > 89 else 2)
        return {
            "latitude": latitude + rng.uniform(-spread, spread),
            "longitude": (longitude + lon_offset + 180) % 360 - 180,
            "altitude": rng.choice([*range(-2000, 14_000, 250), 2**63 - 1, -(2**63)]),
        }

    centres = [(0.0, 0.0), (60.0, 180.0), (89.9, 0.0)]
    records = [
        flight(str(n), snapshot_ts=at(n % 2), **sample_position_near(*centres[n % 3]))
        for n in range(4200)
    ]
    write_parquet(tmp_path / "flights.parquet", records)
    flights = Dataset(spark, str(tmp_path)).flights()
    expected = run_duckdb(load_statement("close_aircraft"), str(tmp_path))
    assert_same_rows(
        close_aircraft(flights, ProximityConfig(leaf_spots=10**6)), expected
    )
    assert_same_rows(close_aircraft(flights, ProximityConfig(leaf_spots=6)), expected)


def test_sparse_traffic_search_does_not_materialize_axes_or_cells(spark):
    flights = spark.range(30_000).selectExpr(
        "string(id) AS id",
        "id AS record_id",
        "timestamp_seconds(0) AS snapshot_ts",
        "0L AS on_ground",
        "30000L AS altitude",
        "if(id = 0, 0.999, id div 200 / 2 + id * 1e-6) AS latitude",
        "id % 200 / 2 + id * 1e-6 AS longitude",
    )
    with stored_bytes() as sizes:
        result = close_aircraft(flights)
    assert collect_sorted_rows(result, "id", "n_close", "nearest_id") == [
        ("0", 1, "400"),
        ("400", 1, "0"),
    ]
    assert sum(sizes) < 80 * 30_000


def test_dense_traffic_search_balances_partitions_and_counts_mostly_by_cell(
    spark, monkeypatch
):
    pair_counts = []
    original_level_pairs = airspace._level_pairs

    def spy_level_pairs(*args):
        pairs = original_level_pairs(*args)
        pair_counts.extend(
            n for _, n in pairs.groupBy(spark_partition_id()).count().collect()
        )
        return pairs

    monkeypatch.setattr(airspace, "_level_pairs", spy_level_pairs)
    flights = spark.range(4000).selectExpr(
        "string(id) AS id",
        "id AS record_id",
        "timestamp_seconds(0) AS snapshot_ts",
        "0L AS on_ground",
        "30000L AS altitude",
        "pmod(hash(id, 1), 2700) * 1e-4 AS latitude",
        "pmod(hash(id, 2), 2700) * 1e-4 AS longitude",
    )
    n_close = close_aircraft(flights).agg(F.sum("n_close")).first()[0]
    assert sum(pair_counts) < n_close
    assert max(pair_counts) < 3 * sum(pair_counts) / min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_large_aircraft_cluster_is_counted_without_generating_all_pairs(spark):
    flights = spark.range(100_000).selectExpr(
        "string(id) AS id",
        "id AS record_id",
        "timestamp_seconds(0) AS snapshot_ts",
        "0L AS on_ground",
        "id % 10 * 100 AS altitude",
        "(id div 400) * 1e-4 AS latitude",
        "(id % 400) * 1e-4 AS longitude",
    )
    result = (
        close_aircraft(flights)
        .groupBy("n_close", ceil(col("nearest_km") * 1000))
        .count()
    )
    assert collect_sorted_rows(result) == [(99_999, 12, 100_000)]
