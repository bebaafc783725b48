-- uses: located_flights
SELECT origin_airport_iata, destination_airport_iata,
    count(DISTINCT id) AS n_flights, min(distance) AS distance
FROM located_flights
WHERE edition = 'in use'
GROUP BY ALL
