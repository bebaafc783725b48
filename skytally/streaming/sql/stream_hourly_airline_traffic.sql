-- uses: active_flights
SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', snapshot_ts))) AS hour_ts,
    airline_name,
    count(DISTINCT record_id) AS n_records,
    max(snapshot_ts) AS last_snapshot
FROM active_flights
WHERE airline_name IS NOT NULL
GROUP BY ALL
