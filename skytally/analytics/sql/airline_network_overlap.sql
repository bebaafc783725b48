WITH networks AS (
    SELECT airline_icao, list(DISTINCT airport) AS served
    FROM (
        SELECT airline_icao, unnest([origin_airport_iata, destination_airport_iata]) AS airport
        FROM flights
    )
    WHERE airline_icao NOT IN ('', 'NaN', 'N/A') AND airport NOT IN ('', 'NaN', 'N/A')
    GROUP BY ALL
)
SELECT
    a.airline_icao AS airline_a,
    b.airline_icao AS airline_b,
    len(list_intersect(a.served, b.served)) AS n_shared,
    n_shared / list_unique(a.served || b.served) AS overlap_ratio
FROM networks AS a
JOIN networks AS b ON a.airline_icao < b.airline_icao
WHERE n_shared > 0
