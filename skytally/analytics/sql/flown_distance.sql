-- uses: placed_sightings
SELECT
    id,
    count(*) AS n_segments,
    count(*) FILTER (km / hours > 1500) AS n_jumps,
    coalesce(sum(km) FILTER (km / hours <= 1500), 0) AS flown_km
FROM (
    SELECT b.id, (epoch_us(b.snapshot_ts) - epoch_us(a.snapshot_ts)) / 3600e6 AS hours,
        2 * 6373 * asin(sqrt(least(1, abs(
            pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))))) AS km
    FROM placed_sightings AS b
    ASOF JOIN placed_sightings AS a ON a.id = b.id AND b.snapshot_ts > a.snapshot_ts
)
GROUP BY id
