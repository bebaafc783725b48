SELECT
    CAST(year(utc) AS INTEGER) AS tech_year,
    strftime(utc, '%Y-%m') AS tech_month,
    strftime(utc, '%Y-%m-%d') AS tech_day,
    strftime(utc, '%Y%m%d%H%M%S%g') AS snapshot_id,
    count(*) AS n_rows,
    count(DISTINCT id) AS n_flights
FROM (SELECT id, timezone('UTC', snapshot_ts) AS utc FROM flights)
GROUP BY ALL
