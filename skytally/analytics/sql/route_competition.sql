-- uses: known_route_flights
SELECT
    airport_a,
    airport_b,
    count(*) AS n_airlines,
    CAST(sum(volume) AS BIGINT) AS n_flights,
    first(airline_icao ORDER BY volume DESC, airline_icao) AS leader_icao,
    max(volume) / sum(volume) AS leader_share,
    sum(volume * volume) / sum(volume) / sum(volume) AS concentration
FROM (
    SELECT
        least(origin_airport_iata, destination_airport_iata) AS airport_a,
        greatest(origin_airport_iata, destination_airport_iata) AS airport_b,
        airline_icao,
        count(DISTINCT id) AS volume
    FROM known_route_flights
    WHERE id IS NOT NULL AND airline_icao NOT IN ('', 'NaN', 'N/A')
    GROUP BY ALL
)
WHERE airport_a <> airport_b
GROUP BY ALL
