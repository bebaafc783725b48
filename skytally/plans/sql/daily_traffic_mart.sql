-- uses: enriched_flights
SELECT
    CAST(timezone('UTC', snapshot_ts) AS DATE) AS flight_day,
    airline_name,
    aircraft_name,
    origin_airport_continent,
    destination_airport_continent,
    count(*) AS n_rows,
    count(*) FILTER (on_ground = 0) AS n_active,
    count(*) FILTER (distance > 0) AS n_measured,
    coalesce(sum(distance) FILTER (distance > 0), 0) AS distance_sum
FROM enriched_flights
GROUP BY ALL
