-- uses: sightings
SELECT
    id,
    snapshot_ts,
    lag(destination_airport_iata) OVER (PARTITION BY id ORDER BY snapshot_ts) AS old_destination,
    destination_airport_iata AS new_destination,
    coalesce(on_ground = 0, false) AS airborne
FROM sightings
WHERE destination_airport_iata NOT IN ('', 'NaN', 'N/A')
QUALIFY old_destination <> new_destination
