-- A tenth of a degree of latitude is more than 9.26 km, so the band only spares work.
-- uses: placed_sightings
SELECT id, snapshot_ts, count(*) AS n_close,
    first(other ORDER BY km, other) AS nearest_id, min(km) AS nearest_km
FROM (
    SELECT a.id, a.snapshot_ts, b.id AS other,
        2 * 6373 * asin(sqrt(least(1, abs(
            pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))))) AS km
    FROM placed_sightings AS a
    JOIN placed_sightings AS b
        ON a.snapshot_ts = b.snapshot_ts
        AND b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
    WHERE a.on_ground = 0 AND b.on_ground = 0 AND a.id <> b.id
      AND abs(CAST(a.altitude AS HUGEINT) - b.altitude) < 1000
)
WHERE km < 9.26
GROUP BY ALL
