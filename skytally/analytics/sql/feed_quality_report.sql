SELECT
    snapshot_ts,
    count(*) AS n_rows,
    count(*) - count(DISTINCT record_id) AS n_repeated,
    count(*) FILTER (id IS NULL) AS n_no_id,
    count(*) FILTER (coalesce(origin_airport_iata, 'N/A') IN ('NaN', 'N/A')
        OR coalesce(destination_airport_iata, 'N/A') IN ('NaN', 'N/A')) AS n_no_route,
    count(*) FILTER (on_ground IS NULL OR on_ground NOT IN (0, 1)) AS n_bad_flag,
    count(*) FILTER ((latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) IS NOT TRUE)
        AS n_bad_position,
    count(*) FILTER (received_ts > snapshot_ts + INTERVAL 30 MINUTE) AS n_late
FROM flights
GROUP BY snapshot_ts
