-- uses: known_route_flights
WITH routes AS (
    SELECT *
    FROM known_route_flights
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, record_id DESC) = 1
)
SELECT
    airport_iata,
    count(*) FILTER (outbound) AS nb_departures,
    count(*) FILTER (NOT outbound) AS nb_arrivals,
    nb_departures - nb_arrivals AS balance
FROM (
    SELECT origin_airport_iata AS airport_iata, true AS outbound FROM routes
    UNION ALL SELECT destination_airport_iata, false FROM routes
)
GROUP BY airport_iata
