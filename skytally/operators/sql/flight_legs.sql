-- uses: sightings
SELECT
    id,
    count(*) AS n_sightings,
    min(snapshot_ts) AS first_seen,
    max(snapshot_ts) AS last_seen,
    min(snapshot_ts) FILTER (on_ground = 0) AS first_airborne,
    max(snapshot_ts) FILTER (on_ground = 0) AS last_airborne,
    arg_max(registration, snapshot_ts)
        FILTER (registration NOT IN ('', 'NaN', 'N/A')) AS registration,
    arg_max(aircraft_code, snapshot_ts)
        FILTER (aircraft_code NOT IN ('', 'NaN', 'N/A')) AS aircraft_code,
    arg_max(airline_icao, snapshot_ts)
        FILTER (airline_icao NOT IN ('', 'NaN', 'N/A')) AS airline_icao,
    arg_max(origin_airport_iata, snapshot_ts)
        FILTER (origin_airport_iata NOT IN ('', 'NaN', 'N/A')) AS origin_airport_iata,
    arg_max(destination_airport_iata, snapshot_ts)
        FILTER (destination_airport_iata NOT IN ('', 'NaN', 'N/A')) AS destination_airport_iata
FROM sightings
GROUP BY id
