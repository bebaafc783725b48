"""Boundary-case tests for the reports, using small inputs and hand-computed expected results."""

from datetime import date

import pytest
from pytest import approx

from skytally.cli import discover_queries
from skytally.schemas import AIRLINES_SCHEMA, AIRPORTS_SCHEMA, PLANES_SCHEMA
from tests.support import (
    AIRLINE_ROWS,
    AIRPORT_ROWS,
    PLANE_ROWS,
    at,
    flight,
    collect_sorted_rows,
    write_parquet,
)

KM_PER_DEGREE = 111.22983
FIRST, SECOND, FOURTH = [date(2024, 1, day) for day in (1, 2, 4)]
GAMMA = {"airline_icao": "GAM"}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on the given records and the test lookup tables."""
    airports = [{**row, "ident": row["iata_code"]} for row in AIRPORT_ROWS]
    write_parquet(tmp_path / "airports.parquet", airports, AIRPORTS_SCHEMA)
    write_parquet(tmp_path / "planes.parquet", PLANE_ROWS, PLANES_SCHEMA)
    write_parquet(tmp_path / "airlines.parquet", AIRLINE_ROWS, AIRLINES_SCHEMA)

    def run_query(query_name, records, *columns):
        write_parquet(tmp_path / "flights.parquet", records)
        return collect_sorted_rows(
            discover_queries()[query_name](spark, str(tmp_path)), *columns
        )

    return run_query


def km(degrees):
    return approx(degrees * KM_PER_DEGREE, rel=1e-6)


def make_sightings(flight_id, *hours, route=("AAA", "BBB"), **fields):
    return [flight(flight_id, *route, at(hour), **fields) for hour in hours]


def make_sighting_at_position(flight_id, hour, latitude, longitude, **fields):
    return make_sightings(
        flight_id, hour, latitude=latitude, longitude=longitude, **fields
    )


def test_dedupe_sightings_keeps_latest_record_including_nulls(report):
    first, last = flight("a", altitude=1), flight("a")
    records = [last, first, first, flight("A"), flight(None)]
    result = report(
        "dedupe_sightings", records, "id", "altitude", "n_rows", "n_versions"
    )
    assert result == [("A", None, 1, 1), ("a", None, 3, 2)]


def test_turnarounds_break_ties_by_id_and_may_be_negative(report):
    records = make_sightings("b", 1, 2, registration="R") + make_sightings(
        "a", 1, 3, registration="R"
    )
    records += make_sightings("c", 2.5, route=("BBB", "N/A"), registration="R")
    records += make_sightings("d", 4, registration="R")
    assert report("aircraft_turnarounds", records) == [
        ("R", "a", "b", "BBB", -120, False),
        ("R", "b", "c", "BBB", 30, True),
        ("R", "c", "d", None, 90, None),
    ]


def test_utilisation_splits_at_midnight_and_counts_overlaps_once(report):
    records = make_sightings("a", 22, 25, registration="R") + make_sightings(
        "b", 21, 23, registration="R"
    )
    assert report(
        "fleet_utilisation", records + make_sightings("c", 23, 24, registration="S")
    ) == [
        (FIRST, "ALP", "A100", 2, 4, 2),
        (SECOND, "ALP", "A100", 1, 1, 1),
    ]


def test_connection_window_is_60_to_240_minutes_inclusive(report):
    times = [at(11, microseconds=-1), at(11), at(14), at(14, microseconds=1)]
    records = [flight(str(n), "BBB", "CCC", time) for n, time in enumerate(times)]
    records += make_sightings("back", 12, route=("BBB", "AAA")) + make_sightings(
        "g", 12, route=("BBB", "DDD"), **GAMMA
    )
    records += make_sightings("in", 9, 10)
    assert report("connection_opportunities", records)[-1] == ("in", "BBB", 3, 2)


def test_takeoffs_and_landings_skip_invalid_on_ground_flags(report):
    records = [
        r
        for n, flag in enumerate([1, None, 0, 7, 1])
        for r in make_sightings("a", n, on_ground=flag)
    ]
    assert report("takeoffs_and_landings", records) == [
        ("a", at(2), at(0), "takeoff", "AAA"),
        ("a", at(4), at(2), "landing", "BBB"),
    ]


def test_destination_changes_ignore_missing_values(report):
    codes = ["BBB", "N/A", "BBB", "CCC", "BBB"]
    records = [
        flight("a", "AAA", code, at(n), on_ground=n // 4)
        for n, code in enumerate(codes)
    ]
    assert report("destination_changes", records) == [
        ("a", at(3), "BBB", "CCC", True),
        ("a", at(4), "CCC", "BBB", False),
    ]


def test_flown_distance_handles_antimeridian_and_excludes_position_jumps(report):
    # 13.4 degrees per hour is 1,490 km/h; 13.5 degrees per hour is 1,502 km/h.
    longitudes = [179.0, -179.0, -165.6, -152.1]
    records = [
        r
        for n, lon in enumerate(longitudes)
        for r in make_sighting_at_position("a", n, 0.0, lon)
    ]
    assert report("flown_distance", records) == [("a", 3, 1, km(15.4))]


def test_turnover_compares_only_with_previous_snapshot(report):
    assert report(
        "snapshot_turnover",
        make_sightings("a", 1, 1, 2)
        + make_sightings("b", 1, 30)
        + make_sightings(None, 31),
    ) == [
        (at(1), None, 2, 0, 0),
        (at(2), at(1), 0, 1, 1),
        (at(30), at(2), 1, 0, 1),
        (at(31), at(30), 0, 0, 1),
    ]


def test_nearest_airport_matches_only_within_ten_km(report):
    records = make_sighting_at_position(
        "in", 1, 0.0, 0.0899, on_ground=1
    ) + make_sighting_at_position("out", 1, 0.0, 0.09, on_ground=1)
    assert report(
        "nearest_airport_on_ground",
        records + make_sighting_at_position("air", 1, 0.0, 0.0),
    ) == [
        ("in", at(1), "AAA", km(0.0899)),
        ("out", at(1), None, None),
    ]


def test_top_ten_routes_break_ties_by_code(report):
    records = [flight("a", "AAA", code) for code in "KJIHGFEDCBA"]
    records += make_sightings("b", 23.99, 24, route="ZZ")
    result = report(
        "busiest_routes_daily", records + make_sightings("c", 1, 2, route="ZZ")
    )
    assert result == [
        (FIRST, 1, "Z", "Z", 2),
        *[(FIRST, n, "AAA", code, 1) for n, code in enumerate("ABCDEFGHI", start=2)],
        (SECOND, 1, "Z", "Z", 1),
    ]


def test_continent_flows_count_distinct_flights_per_grouping_set(report):
    assert report("continent_flows", [flight("a"), flight("a", "AAA", "???")]) == [
        ("destination", None, None, 1, 1, None),
        ("destination", None, "EU", 1, 1, km(10)),
        ("origin", "EU", None, 2, 1, km(10)),
        ("pair", "EU", None, 1, 1, None),
        ("pair", "EU", "EU", 1, 1, km(10)),
        ("total", None, None, 2, 1, km(10)),
    ]


def test_competition_ignores_direction_and_breaks_ties_by_code(report):
    records = make_sightings("a", 1, 2, **GAMMA) + [
        flight("b", "BBB", "AAA"),
        flight("c", "AAA", "AAA"),
    ]
    assert report("route_competition", records) == [
        ("AAA", "BBB", 2, 2, "ALP", 0.5, 0.5)
    ]


def test_tied_airlines_share_rank_and_previous_rank_requires_consecutive_days(report):
    records = (
        make_sightings("a", 23, 24, 72)
        + make_sightings("g", 23, 24, **GAMMA)
        + make_sightings("h", 24, **GAMMA)
    )
    assert report("airline_daily_ranking", records) == [
        (FIRST, "Alpha Air", 1, 0.5, 1, None),
        (FIRST, "Gamma Air", 1, 0.5, 1, None),
        (SECOND, "Alpha Air", 1, 1 / 3, 2, 1),
        (SECOND, "Gamma Air", 2, 2 / 3, 1, 1),
        (FOURTH, "Alpha Air", 1, 1, 1, None),
    ]


def test_leader_streak_ends_only_when_another_known_airline_leads(report):
    records = (
        make_sightings("a", 1, 3, 5)
        + make_sightings("b", 3)
        + make_sightings("x", 2, airline_icao="???")
    )
    assert report("leader_spells", records + make_sightings("g", 4, **GAMMA)) == [
        ("EU", at(1), at(3), "Alpha Air", 2, 2),
        ("EU", at(4), at(4), "Gamma Air", 1, 1),
        ("EU", at(5), at(5), "Alpha Air", 1, 1),
    ]


def test_hourly_series_forward_fills_for_less_than_two_hours(report):
    records = make_sightings("a", 0) + make_sightings("b", 23.5, route=("AAA", "CCC"))
    assert report("indicator_hourly_series", records) == [
        ("EU", at(0), at(0), km(10), km(10)),
        ("EU", at(1), at(0), km(10), km(10)),
        ("EU", at(24), at(23.5), km(90), km(50)),
        ("EU", at(25), at(23.5), km(90), km(90)),
    ]


def test_range_percentiles_interpolate_and_deduplicate_flights(report):
    result = report(
        "model_range_percentiles",
        make_sightings("a", 1, 2, 3) + [flight("b", "CCC", "DDD")],
    )
    assert result == [("Acme 100", 2, km(11), km(15), km(19), km(20))]


def test_network_overlap_counts_airports_not_flights(report):
    records = make_sightings("a", 1, 2)
    records += [flight("g", "BBB", "CCC", **GAMMA), flight("h", "N/A", "D", **GAMMA)]
    assert report("airline_network_overlap", records) == [("ALP", "GAM", 1, 1 / 4)]


def test_route_distances_keep_unknown_airports_and_round_trips(report):
    records = [
        *make_sightings("a", 1, 2),
        flight(None, "AAA", "AAA"),
        flight("b", "AAA", "FFF"),
    ]
    assert report("route_distances", records) == [
        ("AAA", "AAA", 0, 0),
        ("AAA", "BBB", 1, km(10)),
        ("AAA", "FFF", 1, None),
    ]


def test_density_grid_clamps_at_pole_and_wraps_at_antimeridian(report):
    records = make_sighting_at_position(
        "a", 1, 90.0, 180.0, altitude=100
    ) + make_sighting_at_position("a", 2, 89.0, -180.0)
    assert report(
        "traffic_density_grid", records + make_sighting_at_position("b", 24, -0.1, 0.0)
    ) == [
        (FIRST, 89, -180, 2, 1, 100),
        (SECOND, -1, 0, 1, 1, None),
    ]


def test_record_is_late_only_after_thirty_minutes(report):
    valid_record = flight("a", latitude=90.0, longitude=-180.0, received_ts=at(12.5))
    invalid_record = flight(
        None, "NaN", on_ground=2, received_ts=at(12.5, microseconds=1)
    )
    assert report(
        "feed_quality_report", [valid_record, valid_record, invalid_record]
    ) == [(at(12), 3, 1, 1, 1, 1, 1, 1)]


def test_lateness_rounds_up_to_whole_minutes(report):
    delays = [1] * 50 + [2.5] * 45 + [60] * 4 + [1440]
    records = [flight("a", received_ts=at(12, minutes=delay)) for delay in delays]
    assert report("feed_lateness", records) == [(FIRST, 100, 1, 3, 60, 1440)]


def test_snapshot_gaps_flag_intervals_over_45_minutes_and_row_counts_below_half(report):
    times = [at(0), at(0.75), at(1.5, microseconds=1)]
    records = [
        flight("a", snapshot_ts=time)
        for time, n in zip(times, [4, 2, 1])
        for _ in range(n)
    ]
    assert report("snapshot_gaps", records) == [
        (times[0], 4, None, False, None, False),
        (times[1], 2, times[0], False, 4, False),
        (times[2], 1, times[1], True, 3, True),
    ]


def test_airline_is_unmatched_only_if_neither_code_matches(report):
    records = make_sightings(
        "a", 1, 2, route=("GGG", "GGG"), airline_icao="???", airline_iata="AA"
    )
    records += make_sightings("b", 3, airline_icao="alp", aircraft_code="")
    assert report("unmatched_codes", records) == [
        ("airlines", "alp", 1, at(3), at(3)),
        ("airports", "GGG", 4, at(1), at(2)),
        ("planes", "", 1, at(3), at(3)),
    ]


def test_ambiguous_codes_are_listed_even_if_unused(report):
    result = report(
        "ambiguous_lookup_codes", [flight("a", None, aircraft_code="B700")] * 2
    )
    assert result == [("aircraft", "B700", 2, 2), ("airline_iata", "BB", 2, 0)]


def test_cleaning_funnel_includes_fully_filtered_snapshots(report):
    records = [flight("a", "AAA", "CCC", aircraft_code="B700")]
    records += [flight("b", "AAA", "AAA", on_ground=1)]
    assert report(
        "cleaning_funnel", records + make_sightings("c", 12, 13, route=("N/A", "BBB"))
    ) == [
        (at(12), 3, 2, 3, 2, 1, 2),
        (at(13), 1, 0, 0, 0, 0, 0),
    ]


def test_duplicate_flights_require_proximity_and_no_conflicting_aircraft_ids(report):
    def make_callsign_sighting(flight_id, callsign, longitude=1.0, **fields):
        return make_sighting_at_position(
            flight_id, 1, 0.0, longitude, callsign=callsign, **fields
        )

    conflicting_id_rows = make_callsign_sighting(
        "a", "PARKED", icao_24bit="1"
    ) + make_callsign_sighting("b", "PARKED", icao_24bit="2")
    conflicting_id_rows += make_callsign_sighting(
        "c", "TAILS", registration="R"
    ) + make_callsign_sighting("d", "TAILS", registration="S")
    missing_id_rows = make_callsign_sighting(
        "e", "ONE", icao_24bit="N/A", registration="N/A", route=("N/A", "N/A")
    )
    missing_id_rows += make_callsign_sighting(
        "f", "ONE", icao_24bit="1", registration="R"
    )
    proximity_rows = (
        make_callsign_sighting("g", "FAR", 50.0)
        + make_callsign_sighting("h", "FAR")
        + make_callsign_sighting("i", "FAR", 1.04)
    )
    result = report(
        "twin_flights",
        conflicting_id_rows + missing_id_rows + proximity_rows,
        "id",
        "main_id",
    )
    assert result == [("e", "f"), ("i", "h")]


def test_playback_handles_antimeridian_and_skips_gaps_over_two_hours(report):
    records = make_sighting_at_position(
        "a", 0, 0.0, 179.0, altitude=0
    ) + make_sighting_at_position("a", 0.1, 0.0, 0.0)
    records += make_sighting_at_position(
        "a", 0.25, 0.0, -178.6, altitude=300
    ) + make_sighting_at_position("a", 2.26, 0.0, -178.0)
    records += make_sighting_at_position(
        "fast", 0, 0.0, 1.0
    ) + make_sighting_at_position("fast", 1, 0.0, 14.5)
    records += make_sightings("still", 0.01, 2.01, latitude=5.0, longitude=6.0)
    assert report("track_playback", records) == [
        ("a", at(minutes=0), 0, 179, 0),
        ("a", at(minutes=5), 0, approx(179.8), approx(100)),
        ("a", at(minutes=10), 0, approx(-179.4), approx(200)),
        *[("still", at(minutes=5 * n), 5, 6, None) for n in range(1, 25)],
    ]


def test_missing_airports_are_imputed_from_same_flight_then_ground_position(report):
    def make_ground_sighting(flight_id, hour, longitude):
        return make_sighting_at_position(
            flight_id, hour, 0.0, longitude, route=("N/A", None), on_ground=1
        )

    origins = ["", "CCC", "DDD", "NaN"]
    records = [flight("a", origin, None, at(n)) for n, origin in enumerate(origins)]
    records += (
        make_ground_sighting("b", 0, -90.0)
        + make_ground_sighting("b", 1, 0.01)
        + make_sightings("b", 2, route=("", ""))
    )
    records += (
        make_ground_sighting("b", 3, 5.0)
        + make_ground_sighting("b", 4, 10.0)
        + make_ground_sighting("parked", 0, 10.0)
    )
    assert report("recover_missing_routes", records) == [
        ("a", at(0), "CCC", None, "flight", None),
        ("a", at(1), "CCC", None, "feed", None),
        ("a", at(2), "DDD", None, "feed", None),
        ("a", at(3), "DDD", None, "flight", None),
        *[("b", at(n), "AAA", "BBB", "position", "position") for n in range(5)],
        ("parked", at(0), None, None, None, None),
    ]
