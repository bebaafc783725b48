SELECT id, snapshot_ts, record_id, origin_airport_iata, destination_airport_iata,
    on_ground, latitude, longitude, altitude, ground_speed
FROM flights
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, record_id DESC) = 1
