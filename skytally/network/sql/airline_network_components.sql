-- uses: known_route_flights
WITH RECURSIVE links AS (
    SELECT DISTINCT
        airline_icao,
        unnest([origin_airport_iata, destination_airport_iata]) AS source,
        unnest([destination_airport_iata, origin_airport_iata]) AS target
    FROM known_route_flights
    WHERE airline_icao NOT IN ('', 'NaN', 'N/A') AND origin_airport_iata <> destination_airport_iata
), reaches (airline_icao, airport_iata, reached) AS (
    SELECT airline_icao, source, source FROM links
    UNION
    SELECT reaches.airline_icao, airport_iata, target
    FROM reaches JOIN links ON links.airline_icao = reaches.airline_icao AND source = reached
)
SELECT airline_icao, airport_iata, min(reached) AS component, count(*) AS component_size
FROM reaches
GROUP BY ALL
