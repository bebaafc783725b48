-- The wide table under each edition of the lookups.
-- uses: located_flights, plane_editions, airline_editions
WITH matches AS (
    SELECT codes.*, a.edition, a.airline_name, a.airline_country
    FROM (SELECT DISTINCT airline_icao, airline_iata FROM flights) AS codes
    JOIN airline_editions AS a
        ON a.airline_icao = codes.airline_icao OR a.airline_iata = codes.airline_iata
)
SELECT
    f.origin_airport_iata,
    f.destination_airport_iata,
    f.* EXCLUDE (origin_airport_iata, destination_airport_iata, airline_icao, airline_iata),
    p.aircraft_name,
    a.airline_name,
    a.airline_country
FROM located_flights AS f
LEFT JOIN plane_editions AS p ON p.edition = f.edition AND p.aircraft_code = f.aircraft_code
LEFT JOIN matches AS a
    ON a.edition = f.edition
    AND a.airline_icao IS NOT DISTINCT FROM f.airline_icao
    AND a.airline_iata IS NOT DISTINCT FROM f.airline_iata
