SELECT
    snapshot_ts,
    n_records,
    lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts,
    coalesce(snapshot_ts > previous_ts + INTERVAL 45 MINUTE, false) AS after_gap,
    median(n_records) OVER (ORDER BY snapshot_ts ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
        AS usual_records,
    coalesce(n_records < usual_records / 2, false) AS cut_short
FROM (SELECT snapshot_ts, count(DISTINCT record_id) AS n_records FROM flights GROUP BY ALL)
