"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import numpy as np
import pytest

from skytally.analytics import queries, sketches
from tests.support import run_duckdb, frame, collect_sorted_rows

EXACT_FLEETS_SQL = """
    WITH used AS (
        SELECT airline_icao, CAST(snapshot_ts AS DATE) AS day, registration
        FROM flights
        WHERE airline_icao NOT IN ('', 'NaN', 'N/A') AND registration NOT IN ('', 'NaN', 'N/A')
    )
    SELECT airline_icao, day, count(*), count(DISTINCT registration), (
        SELECT count(DISTINCT registration)
        FROM used AS week
        WHERE week.airline_icao = used.airline_icao AND week.day BETWEEN used.day - 6 AND used.day
    )
    FROM used
    GROUP BY airline_icao, day
    ORDER BY airline_icao, day
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_aircraft_is_within_tolerance(spark, data_dir):
    exact = [
        tuple(row.values())
        for row in run_duckdb(EXACT_FLEETS_SQL, data_dir).to_pylist()
    ]
    estimated = collect_sorted_rows(queries.approx_distinct_aircraft(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    np.testing.assert_allclose(
        [r[3:] for r in estimated], [r[3:] for r in exact], rtol=0.05
    )


def test_fleet_sketch_size_is_bounded_at_high_cardinality(spark):
    flights = spark.range(300_000).selectExpr(
        "'ALP' AS airline_icao",
        "string(id % 200000) AS registration",
        "timestamp_seconds(86400 * (id div 150000)) AS snapshot_ts",
    )
    summaries = sketches.fleet_summaries(flights)
    assert all(
        len(sketch) < 20_000 for (sketch,) in collect_sorted_rows(summaries, "aircraft")
    )
    weekly_estimates = collect_sorted_rows(
        sketches.estimate_active_fleet(summaries), "aircraft_week"
    )
    np.testing.assert_allclose(weekly_estimates, [[150_000], [200_000]], rtol=0.03)


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    """Route k appears in 2k + 1 of the first 90,000 records; all remaining routes are unique."""
    flights = spark.range(0, 300_000, numPartitions=5).selectExpr(
        "string(if(id < 90000, floor(sqrt(id)), id)) AS origin_airport_iata",
        """'a,"b' AS destination_airport_iata""",
    )
    frequent_routes = collect_sorted_rows(sketches.find_frequent_routes(flights))
    assert (
        set(range(150, 300))
        <= {int(row[0]) for row in frequent_routes}
        <= set(range(75, 300))
    )
    for origin, destination, n_estimate, n_total in frequent_routes:
        assert (destination, n_total) == ('a,"b', 300_000)
        assert abs(n_estimate - (2 * int(origin) + 1)) <= 150


def test_empty_input_returns_no_frequent_routes(spark):
    assert sketches.find_frequent_routes(frame(spark, [])).isEmpty()
