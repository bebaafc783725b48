-- uses: sightings
SELECT
    id,
    snapshot_ts,
    lag(snapshot_ts) OVER flight AS previous_ts,
    CASE on_ground WHEN 0 THEN 'takeoff' ELSE 'landing' END AS movement,
    CASE WHEN airport NOT IN ('', 'NaN', 'N/A') THEN airport END AS airport_iata
FROM (
    SELECT *, if(on_ground = 0, origin_airport_iata, destination_airport_iata) AS airport
    FROM sightings
)
WHERE on_ground IN (0, 1)
WINDOW flight AS (PARTITION BY id ORDER BY snapshot_ts)
QUALIFY on_ground <> lag(on_ground) OVER flight
