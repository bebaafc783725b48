-- uses: flight_legs
WITH kept AS (
    SELECT *
    FROM flight_legs
    WHERE origin_airport_iata IS NOT NULL
      AND destination_airport_iata IS NOT NULL
      AND first_airborne IS NOT NULL
)
SELECT
    a.id,
    a.destination_airport_iata AS airport_iata,
    count(b.id) AS n_onward,
    count(*) FILTER (b.airline_icao = a.airline_icao) AS n_same_airline
FROM kept AS a
LEFT JOIN kept AS b
    ON b.origin_airport_iata = a.destination_airport_iata
    AND b.destination_airport_iata <> a.origin_airport_iata
    AND epoch_us(b.first_airborne) >= epoch_us(a.last_airborne + INTERVAL 60 MINUTE)
    AND epoch_us(b.first_airborne) <= epoch_us(a.last_airborne + INTERVAL 240 MINUTE)
GROUP BY ALL
