"""Model tests: holdout accuracy, data leakage and edge-case input."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from skytally.models import destination, forecast, queries, remaining_time, segments
from skytally.models.segments import airline_segments
from skytally.models.unusual_tracks import unusual_tracks
from skytally.operators.enrich import enrich
from skytally.plain_sql import load_statement
from skytally.schemas import DESTINATION, ORIGIN
from skytally.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb,
    flight,
    frame,
    collect_sorted_rows,
    make_lookups,
)

TRAIN_CUTOFF = at(24)

LANDINGS_SQL = f"""
    WITH seen AS ({load_statement("sightings")})
    SELECT air.id, air.snapshot_ts, min(ground.snapshot_ts) AS landed,
        (epoch_us(landed) - epoch_us(air.snapshot_ts)) / 60e6 AS actual_minutes
    FROM seen AS air
    JOIN seen AS ground ON ground.id = air.id AND ground.snapshot_ts > air.snapshot_ts
    WHERE air.on_ground = 0 AND ground.on_ground = 1
    GROUP BY air.id, air.snapshot_ts
"""

HOURLY_TRAFFIC_SQL = """
    SELECT origin_airport_iata AS airport_iata, date_trunc('hour', snapshot_ts) AS hour_ts,
        count(DISTINCT id) AS n
    FROM flights
    WHERE origin_airport_iata NOT IN ('', 'NaN', 'N/A') AND id IS NOT NULL
    GROUP BY ALL
"""


def load_held_out_landings(data_dir):
    return run_duckdb(
        f"SELECT * EXCLUDE (landed) FROM ({LANDINGS_SQL}) WHERE landed >= '{TRAIN_CUTOFF}'",
        data_dir,
    )


def test_remaining_time_beats_median_baseline(spark, sample_dir):
    result = queries.remaining_time_model(spark, sample_dir).toArrow()
    assert_same_rows(
        result.drop(["predicted_minutes"]), load_held_out_landings(sample_dir)
    )
    examples = run_duckdb(LANDINGS_SQL, sample_dir).to_pandas()
    result = result.to_pandas()
    median = examples.actual_minutes[examples.landed < TRAIN_CUTOFF].median()
    mae = (result.actual_minutes - result.predicted_minutes).abs().mean(skipna=False)
    assert mae <= 0.4 * (result.actual_minutes - median).abs().mean()


def test_remaining_time_is_finite_on_edge_case_data(spark, awkward_dir):
    result = queries.remaining_time_model(spark, awkward_dir).toArrow()
    assert_same_rows(
        result.drop(["predicted_minutes"]), load_held_out_landings(awkward_dir)
    )
    predicted = result["predicted_minutes"].to_numpy()
    assert len(predicted) and np.isfinite(predicted).all() and (predicted >= 0).all()


def test_remaining_time_trains_only_on_landings_before_cutoff(spark):
    records = [
        flight("past", snapshot_ts=at(0)),
        flight("past", snapshot_ts=at(minutes=49), on_ground=1),
        flight("open", snapshot_ts=at(20)),
        flight("open", snapshot_ts=TRAIN_CUTOFF, on_ground=1),
    ]
    flights = frame(spark, records)
    airports = make_lookups(spark).airports
    assert collect_sorted_rows(
        remaining_time.backtest(flights, airports, TRAIN_CUTOFF)
    ) == [("open", at(20), 240, 49)]
    untrained_df = remaining_time.backtest(flights, airports, at(0))
    assert collect_sorted_rows(untrained_df, "predicted_minutes") == [(None,), (None,)]


def test_destination_model_meets_per_origin_mode_baseline(spark, sample_dir):
    legs = (
        run_duckdb(load_statement("flight_legs"), sample_dir)
        .to_pandas()
        .dropna(subset=[ORIGIN])
    )
    is_training = legs[DESTINATION].notna() & (legs.last_seen < TRAIN_CUTOFF)
    mode_by_origin = (
        legs[is_training]
        .groupby(ORIGIN)[DESTINATION]
        .agg(lambda codes: codes.mode()[0])
    )
    result = queries.missing_destination_model(spark, sample_dir).toArrow().to_pandas()

    assert sorted(result.id) == sorted(legs.id[~is_training])
    assert result.predicted_destination.notna().all()
    labelled = result.dropna(subset=["actual_destination"])
    accuracy = (labelled.predicted_destination == labelled.actual_destination).mean()
    assert accuracy >= max(
        0.85,
        (labelled[ORIGIN].map(mode_by_origin) == labelled.actual_destination).mean(),
    )


def test_destination_model_has_no_label_leakage(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    baseline_df = destination.backtest(
        dataset.flights(), dataset.airports(), TRAIN_CUTOFF
    )
    labelled_ids = [
        flight_id
        for (flight_id,) in collect_sorted_rows(
            baseline_df.dropna(subset=["actual_destination"]), "id"
        )
    ]
    corrupted_label = when(col("id").isin(labelled_ids), "QQQ").otherwise(
        col(DESTINATION)
    )
    flights = dataset.flights().withColumn(DESTINATION, corrupted_label)
    corrupted_df = destination.backtest(flights, dataset.airports(), TRAIN_CUTOFF)
    assert labelled_ids and baseline_df.where("predicted_destination IS NULL").isEmpty()
    assert_same_rows(
        corrupted_df.drop("actual_destination"), baseline_df.drop("actual_destination")
    )


def test_predicted_destination_is_null_without_training_data(spark):
    result = destination.backtest(
        frame(spark, [flight("a")]), make_lookups(spark).airports, at(0)
    )
    assert collect_sorted_rows(result) == [("a", "AAA", "BBB", None)]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    traffic = {
        (a, h): n
        for a, h, n in zip(
            *run_duckdb(HOURLY_TRAFFIC_SQL, sample_dir).to_pydict().values()
        )
    }
    airports = {airport for airport, hour in traffic if hour.date() < date(2024, 1, 3)}
    grid = sorted((airport, hour) for airport in airports for hour in range(48, 72))
    actual = np.array([traffic.get((airport, at(hour)), 0) for airport, hour in grid])
    baseline = np.array(
        [traffic.get((airport, at(hour - 24)), 0) for airport, hour in grid]
    )

    result = collect_sorted_rows(queries.airport_traffic_forecast(spark, sample_dir))
    assert [row[:3] for row in result] == [
        (a, at(h), n) for (a, h), n in zip(grid, actual)
    ]
    predicted = np.array([row[3] for row in result])
    assert (predicted >= 0).all()
    assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
        baseline - actual
    )


def test_forecast_ignores_outages_and_held_out_day(spark):
    flights_by_day = {0: 4, 1: 4, 2: 0, 3: 4, 4: 1, 5: 9}
    records = [
        flight(str(n), snapshot_ts=at(24 * day + 8))
        for day, n_flights in flights_by_day.items()
        for n in range(n_flights)
    ]
    records += [
        flight("x", "NEW", snapshot_ts=at(24 * 5)),
        flight(None, "BBB"),
        flight("y", ""),
    ]
    result = collect_sorted_rows(forecast.backtest(frame(spark, records)))
    assert [row[:2] for row in result] == [
        ("AAA", at(24 * 5 + hour)) for hour in range(24)
    ]
    np.testing.assert_allclose(
        [row[2:] for row in result[7:10]], [(0, 0), (9, 4), (0, 0)]
    )


def test_segmentation_handles_fewer_airlines_than_segments(spark):
    def compute_segments(*codes):
        flights = frame(spark, [flight("a", airline_icao=code) for code in codes])
        return collect_sorted_rows(
            airline_segments(enrich(flights, make_lookups(spark))), "n_rows", "segment"
        )

    assert compute_segments() == []
    assert compute_segments("ALP", "ALP", "BET", "GAM", "XXX") == [
        (1, 0),
        (1, 0),
        (2, 1),
    ]


def test_injected_track_anomalies_score_highest(spark):
    def make_track(flight_id, latitude=0.0, altitude=35_000, speed=450):
        fields = {"latitude": latitude, "altitude": altitude, "ground_speed": speed}
        steps = (3.5, 4.5, 5.5, 6.5)
        return [
            flight(flight_id, snapshot_ts=at(x), longitude=x, **fields) for x in steps
        ]

    records = [
        r
        for n in range(30)
        for r in make_track(str(n), n / 500, 34_000 + 60 * n, 440 + n)
    ]
    records += make_track("detour", latitude=0.9)
    records += make_track("low", altitude=9000) + make_track("slow", speed=200)
    records += make_track("no readings", altitude=None, speed=None) + make_track(
        "lost", latitude=None
    )
    records += make_track("glitch", altitude=0)[:1] + make_track("glitch")[1:]
    scores = unusual_tracks(frame(spark, records), make_lookups(spark).airports)

    ranked = collect_sorted_rows(scores, "score", "id", "reason")
    assert len(ranked) == 35
    assert {row[1:] for row in ranked if row[0] > 5} == {
        ("detour", "path"),
        ("low", "altitude"),
        ("slow", "speed"),
    }
    assert collect_sorted_rows(scores, "worst_sighting", "id")[-1][1] == "glitch"


def test_consistent_route_detour_is_not_anomalous(spark):
    def make_track(flight_id, origin, destination, latitude):
        positions = [(latitude, lon) for lon in (-30.0, -40.0, -50.0, -60.0)] + [
            (0.0, 0.0)
        ]
        return [
            flight(flight_id, origin, destination, at(n), latitude=lat, longitude=lon)
            for n, (lat, lon) in enumerate(positions)
        ]

    records = [
        r for n in range(30) for r in make_track(f"far{n}", "AAA", "CCC", 25 + n / 500)
    ]
    records += [
        r for n in range(90) for r in make_track(f"direct{n}", "CCC", "AAA", n / 500)
    ]
    scores = unusual_tracks(frame(spark, records), make_lookups(spark).airports)
    detour_rows = collect_sorted_rows(
        scores.where("id LIKE 'far%'"), "score", "n_sightings"
    )
    assert len(detour_rows) == 30 and all(
        score < 2 and n_sightings == 4 for score, n_sightings in detour_rows
    )


def test_poor_segmentation_emits_warning(spark, monkeypatch):
    monkeypatch.setattr(segments, "_MOST_STARTS", 1)
    cube_corners_df = spark.range(8).selectExpr(
        "string(id) airline_name",
        "1 + id % 2 n_rows",
        "1 + (id & 2) distance_mean",
        "id & 4 share",
    )
    monkeypatch.setattr(segments, "airline_profiles", lambda profiles: profiles)
    with pytest.warns(UserWarning, match="of the variance"):
        airline_segments(
            cube_corners_df.withColumnRenamed("share", "regional_share"), k=2
        )


def test_track_scores_are_finite_on_edge_case_data(spark, awkward_dir):
    scores = queries.unusual_tracks(spark, awkward_dir).toArrow()["score"].to_numpy()
    assert len(scores) and np.isfinite(scores).all()
