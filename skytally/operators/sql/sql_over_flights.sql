-- uses: enriched_flights
SELECT
    airline_name,
    count(*) AS n_rows,
    count(*) FILTER (on_ground = 0) AS n_active,
    max(distance) FILTER (on_ground = 0) AS longest_active_km
FROM enriched_flights
WHERE airline_name IS NOT NULL
GROUP BY airline_name
