SELECT
    flight_day,
    count(*) AS n_rows,
    quantile_disc(minutes, 0.5) AS minutes_p50,
    quantile_disc(minutes, 0.95) AS minutes_p95,
    quantile_disc(minutes, 0.99) AS minutes_p99,
    max(minutes) AS minutes_p100
FROM (
    SELECT
        CAST(timezone('UTC', snapshot_ts) AS DATE) AS flight_day,
        CAST(ceil((epoch_us(received_ts) - epoch_us(snapshot_ts)) / 60e6) AS BIGINT) AS minutes
    FROM flights
)
GROUP BY flight_day
