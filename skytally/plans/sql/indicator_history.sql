-- uses: top_airline, top_regional_airline, longest_active_flight, mean_distance_per_continent
-- uses: top_aircraft_model, top_models_per_airline, most_imbalanced_airport
SELECT snapshot_ts AS date_heure, 'top_airline' AS indicator, CAST(NULL AS VARCHAR) AS scope,
    airline_name AS subject, CAST(nb_flights AS DOUBLE) AS metric
FROM top_airline
UNION ALL
SELECT snapshot_ts, 'top_regional_airline', continent, airline_name, number_of_flights
FROM top_regional_airline
UNION ALL
SELECT snapshot_ts, 'longest_active_flight', NULL, id, distance
FROM longest_active_flight
UNION ALL
SELECT snapshot_ts, 'mean_distance_per_continent', continent, NULL, distance_mean
FROM mean_distance_per_continent
UNION ALL
SELECT snapshot_ts, 'top_aircraft_model', NULL, aircraft, number_of_flights
FROM top_aircraft_model
UNION ALL
SELECT snapshot_ts, 'top_models_per_airline', airline_name, aircraft_name, number_of_flights
FROM top_models_per_airline
UNION ALL
SELECT snapshot_ts, 'most_imbalanced_airport', NULL, airport_iata, difference
FROM most_imbalanced_airport
