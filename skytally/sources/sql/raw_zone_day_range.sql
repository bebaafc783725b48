SELECT *, strftime(timezone('UTC', snapshot_ts), '%Y-%m-%d') AS tech_day
FROM flights
WHERE tech_day BETWEEN '2023-12-31' AND '2024-01-01'
