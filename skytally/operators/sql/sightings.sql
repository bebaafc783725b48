SELECT *
FROM flights
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, snapshot_ts ORDER BY record_id DESC) = 1
