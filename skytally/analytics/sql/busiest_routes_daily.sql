-- uses: known_route_flights
SELECT
    flight_day,
    CAST(row_number() OVER (
        PARTITION BY flight_day
        ORDER BY n_flights DESC, origin_airport_iata, destination_airport_iata
    ) AS INTEGER) AS route_rank,
    * EXCLUDE (flight_day)
FROM (
    SELECT CAST(timezone('UTC', snapshot_ts) AS DATE) AS flight_day,
        origin_airport_iata, destination_airport_iata, count(DISTINCT id) AS n_flights
    FROM known_route_flights
    WHERE id IS NOT NULL
    GROUP BY ALL
)
QUALIFY route_rank <= 10
