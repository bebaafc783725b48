-- uses: mean_distance_per_continent
WITH hours AS (
    SELECT DISTINCT to_timestamp(3600 * (floor(epoch(snapshot_ts) / 3600) + unnest([0, 1, 2])))
        AS hour_ts
    FROM mean_distance_per_continent
), series AS (
    SELECT continent, hour_ts, snapshot_ts AS date_heure, distance_mean
    FROM hours
    JOIN mean_distance_per_continent
        ON snapshot_ts <= hour_ts AND snapshot_ts > hour_ts - INTERVAL 2 HOUR
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY continent, hour_ts)
)
SELECT *, avg(distance_mean) OVER (
    PARTITION BY continent ORDER BY hour_ts RANGE INTERVAL 23 HOUR PRECEDING
) AS trailing_mean
FROM series
