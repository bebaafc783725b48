-- uses: clean_flights, airport_editions, plane_editions, airline_editions
SELECT lookup_name, code, count(*) AS n_misses,
    min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
FROM (
    SELECT 'airports' AS lookup_name, code, snapshot_ts
    FROM (
        SELECT snapshot_ts, unnest([origin_airport_iata, destination_airport_iata]) AS code
        FROM clean_flights
    )
    ANTI JOIN airport_editions ON edition = 'in use' AND iata_code = code
    UNION ALL
    SELECT 'planes', f.aircraft_code, snapshot_ts
    FROM clean_flights AS f
    ANTI JOIN plane_editions AS p ON edition = 'in use' AND p.aircraft_code = f.aircraft_code
    UNION ALL
    SELECT 'airlines', f.airline_icao, snapshot_ts
    FROM clean_flights AS f
    ANTI JOIN airline_editions AS a ON a.edition = 'in use' AND a.airline_icao = f.airline_icao
    ANTI JOIN airline_editions AS b ON b.edition = 'in use' AND b.airline_iata = f.airline_iata
)
WHERE code IS NOT NULL
GROUP BY ALL
