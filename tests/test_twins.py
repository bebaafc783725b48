from skytally.analytics import twins
from tests.support import flight, frame, collect_sorted_rows


def test_distinct_aircraft_sharing_callsign_are_filtered_before_join(
    spark, monkeypatch
):
    join_input_counts = []
    original_tiled_join = twins.tiled_join

    def spy_tiled_join(left, right, keys):
        join_input_counts.append(left.count() + right.count())
        return original_tiled_join(left, right, keys)

    def make_flight(flight_id, icao_address, longitude):
        identifiers = {
            "callsign": "SAME",
            "icao_24bit": icao_address,
            "registration": None,
        }
        return flight(flight_id, latitude=10.0, longitude=longitude, **identifiers)

    monkeypatch.setattr(twins, "tiled_join", spy_tiled_join)
    parked_flights = [make_flight(f"parked{n}", str(n), 20.0) for n in range(1000)]
    duplicates = [
        make_flight("twin", "7", 20.01),
        make_flight("a", "A", -0.01),
        make_flight("b", "N/A", 0.01),
    ]
    matches = twins.twin_flights(frame(spark, parked_flights + duplicates))
    assert collect_sorted_rows(matches, "id", "main_id", "n_snapshots") == [
        ("b", "a", 1),
        ("twin", "parked7", 1),
    ]
    assert sum(join_input_counts) < len(parked_flights)
