-- uses: flight_legs
WITH RECURSIVE links AS (
    SELECT origin_airport_iata AS source, destination_airport_iata AS target,
        first_airborne, last_airborne
    FROM flight_legs
    WHERE source <> target AND first_airborne IS NOT NULL
), hub AS (
    SELECT source AS hub_iata FROM links GROUP BY source ORDER BY count(*) DESC, source LIMIT 1
), arrivals (hub_iata, airport_iata, arrival) AS (
    SELECT hub_iata, target, last_airborne FROM links JOIN hub ON source = hub_iata
    UNION
    SELECT hub_iata, target, last_airborne
    FROM arrivals
    JOIN links ON source = airport_iata AND first_airborne >= arrival + INTERVAL 60 MINUTE
)
SELECT hub_iata, airport_iata, min(arrival) AS earliest_arrival
FROM arrivals
WHERE airport_iata <> hub_iata
GROUP BY ALL
