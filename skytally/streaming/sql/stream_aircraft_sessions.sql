SELECT registration, min(snapshot_ts) AS session_start, max(snapshot_ts) AS session_end,
    count(*) AS n_snapshots
FROM (
    SELECT *, count(*) FILTER (snapshot_ts > previous_ts + INTERVAL 3 HOUR)
        OVER (PARTITION BY registration ORDER BY snapshot_ts) AS session_no
    FROM (
        SELECT *, lag(snapshot_ts) OVER (PARTITION BY registration ORDER BY snapshot_ts)
            AS previous_ts
        FROM (SELECT DISTINCT registration, snapshot_ts FROM flights)
        WHERE registration NOT IN ('', 'NaN', 'N/A')
    )
)
GROUP BY registration, session_no
