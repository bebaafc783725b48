-- uses: active_flights
SELECT snapshot_ts, manufacturer, count(*) AS number_of_flights
FROM (
    SELECT snapshot_ts, coalesce(
        (SELECT min(m.manufacturer)
         FROM plane_makers AS m
         WHERE m.aircraft_code = f.aircraft_code
           AND m.aircraft_code NOT IN ('', '\N') AND m.manufacturer NOT IN ('', '\N')),
        split_part(aircraft_name, ' ', 1)
    ) AS manufacturer
    FROM active_flights AS f
)
WHERE manufacturer <> ''
GROUP BY snapshot_ts, manufacturer
QUALIFY 1 = row_number() OVER (
    PARTITION BY snapshot_ts ORDER BY number_of_flights DESC, manufacturer)
