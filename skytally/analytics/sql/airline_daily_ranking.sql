-- uses: active_flights
WITH ranked AS (
    SELECT *,
        n_flights / sum(n_flights) OVER (PARTITION BY flight_day) AS day_share,
        CAST(rank() OVER (PARTITION BY flight_day ORDER BY n_flights DESC) AS INTEGER) AS day_rank
    FROM (
        SELECT CAST(timezone('UTC', snapshot_ts) AS DATE) AS flight_day, airline_name,
            count(DISTINCT id) AS n_flights
        FROM active_flights
        WHERE id IS NOT NULL AND airline_name IS NOT NULL
        GROUP BY ALL
    )
)
SELECT today.*, yesterday.day_rank AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS yesterday
    ON yesterday.airline_name = today.airline_name AND yesterday.flight_day = today.flight_day - 1
