-- Sweeps over each aircraft's starts and ends, and adds up the time with any flight under way.
-- uses: flight_legs
WITH leg_days AS (
    SELECT *, unnest(generate_series(date_trunc('day', up), down, INTERVAL 1 DAY)) AS midnight
    FROM (
        SELECT registration, airline_icao, aircraft_code,
            timezone('UTC', first_airborne) AS up, timezone('UTC', last_airborne) AS down
        FROM flight_legs
    )
    WHERE registration IS NOT NULL AND airline_icao IS NOT NULL AND aircraft_code IS NOT NULL
), sweep AS (
    SELECT *,
        sum(change) OVER aircraft AS under_way,
        epoch_us(lead(moment) OVER aircraft) - epoch_us(moment) AS micros
    FROM (
        SELECT *, greatest(up, midnight) AS moment, 1 AS change FROM leg_days
        UNION ALL SELECT *, least(down, midnight + INTERVAL 1 DAY), -1 FROM leg_days
    )
    WINDOW aircraft AS (
        PARTITION BY midnight, airline_icao, aircraft_code, registration ORDER BY moment)
)
SELECT
    CAST(midnight AS DATE) AS flight_day,
    airline_icao,
    aircraft_code,
    count(DISTINCT registration) AS n_aircraft,
    sum(micros) / 3600e6 AS airborne_hours,
    airborne_hours / n_aircraft AS hours_per_aircraft
FROM sweep
WHERE under_way > 0 AND micros > 0
GROUP BY 1, 2, 3
