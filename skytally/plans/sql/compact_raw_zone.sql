SELECT
    strftime(timezone('UTC', snapshot_ts), '%Y-%m-%d') AS tech_day,
    count(*) AS n_rows_read,
    count(DISTINCT record_id) AS n_rows_written,
    count(DISTINCT snapshot_ts) AS n_snapshots,
    min(snapshot_ts) AS first_snapshot,
    max(snapshot_ts) AS last_snapshot
FROM flights
GROUP BY ALL
