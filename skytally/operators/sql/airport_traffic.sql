-- uses: enriched_flights
SELECT
    snapshot_ts,
    airport_iata,
    coalesce(outbound.n, 0) AS nb_departures,
    coalesce(inbound.n, 0) AS nb_arrivals,
    abs(nb_departures - nb_arrivals) AS difference,
    outbound.n IS NULL OR inbound.n IS NULL AS one_sided
FROM (
    SELECT snapshot_ts, origin_airport_iata AS airport_iata, count(id) AS n
    FROM enriched_flights GROUP BY ALL
) AS outbound
FULL JOIN (
    SELECT snapshot_ts, destination_airport_iata AS airport_iata, count(id) AS n
    FROM enriched_flights GROUP BY ALL
) AS inbound USING (snapshot_ts, airport_iata)
