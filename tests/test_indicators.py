"""Tests for enrichment and indicators, using 14 flights so results can be verified by hand."""

import pytest
from pyspark.errors import AnalysisException
from pytest import approx

from skytally.operators import indicators
from skytally.operators.adhoc import run_sql
from skytally.operators.cleaning import active_flights, routed_flights
from skytally.operators.enrich import enrich, enriched_schema
from skytally.plans.catalog import indicator_schemas
from skytally.schemas import FLIGHTS_SCHEMA, STRING, enforce_schema, build_schema
from tests.support import (
    assert_same_rows,
    flight,
    frame,
    make_rows,
    collect_sorted_rows,
    make_lookups,
)

FLIGHT_ROWS = make_rows(
    "id origin_airport_iata destination_airport_iata aircraft_code airline_icao airline_iata "
    "on_ground",
    ("f01", "AAA", "BBB", "A100", "ALP", "AA", 0),
    ("f02", "AAA", "BBB", "A100", "N/A", "AA", 0),
    ("f03", "BBB", "AAA", "A200", "ALP", "N/A", 0),
    ("f04", "AAA", "CCC", "B700", "ALP", "AA", 0),
    ("f05", "CCC", "DDD", "A100", "BET", "BB", 0),
    ("f06", "DDD", "CCC", "C100", "GAM", "N/A", 0),
    ("f07", "EEE", "AAA", "A200", "GAM", "N/A", 0),
    ("f08", "AAA", "AAA", "C100", "ALP", "AA", 1),
    ("f09", "AAA", "FFF", "XXXX", "XXX", "XX", 0),
    ("f10", "GGG", "BBB", "A100", "GAM", "N/A", 0),
    ("f11", "FFF", "FFF", "XXXX", "XXX", "XX", 0),
    ("f12", "N/A", "BBB", "A100", "ALP", "AA", 0),
    ("f13", "AAA", "NaN", "A100", "ALP", "AA", 0),
    ("f14", None, "BBB", "A100", "ALP", "AA", 0),
)


def km(value):
    return approx(value, abs=0.01)


@pytest.fixture(scope="module")
def enriched(spark):
    return enrich(frame(spark, FLIGHT_ROWS), make_lookups(spark))


def test_duplicate_join_keys_fan_out_flight_rows(spark, enriched):
    assert routed_flights(frame(spark, FLIGHT_ROWS)).count() == 11
    assert enriched.count() == 13
    assert active_flights(enriched).count() == 12
    assert collect_sorted_rows(enriched.filter("distance IS NULL"), "id") == [
        ("f09",),
        ("f10",),
        ("f11",),
    ]
    assert enriched.schema.simpleString() == enriched_schema().simpleString()


def test_top_airline(enriched):
    assert collect_sorted_rows(indicators.top_airline(enriched)) == [("Alpha Air", 5)]


def test_top_regional_airline_breaks_ties_by_name_and_ranks_nulls_last(enriched):
    assert collect_sorted_rows(indicators.top_regional_airline(enriched)) == [
        ("AS", None, 0, "Asia"),
        ("EU", "Alpha Air", 3, "Europe"),
        ("NA", "Beta Air", 1, "North America"),
    ]


def test_longest_flight_keeps_all_ties(enriched):
    longest = collect_sorted_rows(
        indicators.longest_active_flight(enriched), "id", "distance"
    )
    assert longest == [
        ("f04", km(10010.68)),
        ("f04", km(10010.68)),
        ("f07", km(10010.68)),
    ]


def test_mean_distance_excludes_null_and_zero_distances(enriched):
    assert collect_sorted_rows(indicators.mean_distance_per_continent(enriched)) == [
        ("AN", km(10010.68), None),
        ("EU", km(4671.65), "Europe"),
        ("NA", km(2224.60), "North America"),
    ]


def test_continent_names_can_be_overridden(enriched):
    means_df = indicators.mean_distance_per_continent(
        enriched, names={"AN": "Antarctica"}
    )
    assert collect_sorted_rows(means_df, "continent_name") == [
        (None,),
        (None,),
        ("Antarctica",),
    ]


def test_top_model_and_manufacturer(enriched):
    assert collect_sorted_rows(indicators.top_aircraft_model(enriched)) == [
        ("Acme 100", 5)
    ]
    assert collect_sorted_rows(indicators.top_manufacturer(enriched)) == [("Acme", 7)]


def test_top_models_per_airline(enriched):
    assert collect_sorted_rows(indicators.top_models_per_airline(enriched)) == [
        ("Alpha Air", "Acme 100", 2),
        ("Alpha Air", "Acme 200", 1),
        ("Alpha Air", "Bolt 7", 1),
        ("Beta Air", "Acme 100", 1),
        ("Beta Cargo", "Acme 100", 1),
        ("Gamma Air", "Acme 100", 1),
        ("Gamma Air", "Acme 200", 1),
        ("Gamma Air", "Comet 1", 1),
    ]


def test_top_models_per_country(enriched):
    assert collect_sorted_rows(indicators.top_models_per_country(enriched, k=2)) == [
        ("Canada", "Acme 100", 2),
        ("Canada", "Acme 200", 1),
        ("France", "Acme 100", 3),
        ("France", "Acme 200", 1),
    ]


def test_most_imbalanced_airport(enriched):
    assert collect_sorted_rows(indicators.most_imbalanced_airport(enriched)) == [
        ("AAA", 3)
    ]


def test_one_sided_airports_are_included_only_when_requested(spark):
    outbound = [
        flight(f"f{n}", "EEE", code) for n, code in enumerate(["AAA", "BBB", "CCC"])
    ]
    enriched_df = enrich(
        frame(spark, [*outbound, flight(None, "AAA", "DDD")]), make_lookups(spark)
    )
    assert collect_sorted_rows(indicators.most_imbalanced_airport(enriched_df)) == [
        ("AAA", 1)
    ]
    assert collect_sorted_rows(
        indicators.most_imbalanced_airport(enriched_df, include_one_sided=True)
    ) == [("EEE", 3)]


def test_compute_all_indicators_matches_individual_results(spark, enriched):
    results = indicators.compute_all_indicators(
        frame(spark, FLIGHT_ROWS), make_lookups(spark)
    )
    for name, result_df in results.items():
        assert_same_rows(result_df, getattr(indicators, name)(enriched))


def test_empty_input_returns_empty_indicators_with_expected_schemas(spark):
    results = indicators.compute_all_indicators(frame(spark, []), make_lookups(spark))
    for name, schema in indicator_schemas().items():
        assert enforce_schema(results[name], schema).isEmpty()


def test_best_match_returns_one_row_per_flight(spark):
    best_match_df = enrich(frame(spark, FLIGHT_ROWS), make_lookups(spark), match="best")
    assert best_match_df.count() == 11
    assert collect_sorted_rows(indicators.top_airline(best_match_df)) == [
        ("Alpha Air", 4)
    ]
    assert collect_sorted_rows(indicators.most_imbalanced_airport(best_match_df)) == [
        ("AAA", 2),
        ("BBB", 2),
    ]


def test_rejects_unknown_match_mode(spark):
    with pytest.raises(ValueError, match="match"):
        enrich(frame(spark, []), make_lookups(spark), match="first")


def test_missing_route_markers_are_configurable(spark):
    flights_df = frame(spark, [flight("kept", "N/A"), flight("dropped", "???")])
    assert collect_sorted_rows(
        enrich(flights_df, make_lookups(spark), markers=["???"]), "id"
    ) == [("kept",)]


def test_antipodes_are_half_the_circumference_apart(spark):
    columns = "iata_code latitude_deg longitude_deg continent"
    northern_airports = make_rows(
        columns, *[(f"N{n}", str(n), "0", "EU") for n in range(90)]
    )
    southern_airports = make_rows(
        columns, *[(f"S{n}", str(-n), "180", "OC") for n in range(90)]
    )
    flights_df = frame(spark, [flight("f", f"N{n}", f"S{n}") for n in range(90)])
    enriched_df = enrich(
        flights_df, make_lookups(spark, northern_airports + southern_airports)
    )
    assert collect_sorted_rows(enriched_df, "distance") == [(km(20021.37),)] * 90


def test_longest_flight_preserves_extra_feed_columns(spark):
    flights_df = frame(
        spark,
        [flight("f", receiver="r;1")],
        build_schema(FLIGHTS_SCHEMA, receiver=STRING),
    )
    longest_df = indicators.longest_active_flight(
        enrich(flights_df, make_lookups(spark))
    )
    assert collect_sorted_rows(longest_df, "receiver") == [("r;1",)]


def test_sql_result_is_usable_after_temp_views_are_dropped(spark, enriched):
    result_df = run_sql(
        enriched,
        "SELECT id FROM enriched_flights WHERE airline_name = :name AND id RLIKE '[0-9]{2}' "
        "EXCEPT SELECT id FROM active_flights",
        {"name": "Alpha Air"},
    )
    assert spark.catalog.listTables() == []
    assert collect_sorted_rows(result_df) == [("f08",)]


def test_sql_drops_temp_views_on_failure(spark, enriched):
    with pytest.raises(AnalysisException):
        run_sql(enriched, "SELECT no_such_column FROM active_flights")
    assert spark.catalog.listTables() == []


def test_sql_does_not_replace_existing_temp_view(spark, enriched):
    spark.range(3).createTempView("active_flights")
    try:
        with pytest.raises(AnalysisException):
            run_sql(enriched, "SELECT 1")
        assert [view.name for view in spark.catalog.listTables()] == ["active_flights"]
        assert spark.table("active_flights").count() == 3
    finally:
        spark.catalog.dropTempView("active_flights")
