-- uses: airport_editions, plane_editions, airline_editions
WITH listed (edition, code_kind, code) AS (
    SELECT edition, 'airport', iata_code FROM airport_editions
    UNION ALL SELECT edition, 'aircraft', aircraft_code FROM plane_editions
    UNION ALL SELECT edition, 'airline_icao', airline_icao FROM airline_editions
    UNION ALL SELECT edition, 'airline_iata', airline_iata FROM airline_editions
), carried (code_kind, code) AS (
    SELECT 'airport', unnest(list_distinct([origin_airport_iata, destination_airport_iata]))
    FROM flights
    UNION ALL SELECT 'aircraft', aircraft_code FROM flights
    UNION ALL SELECT 'airline_icao', airline_icao FROM flights
    UNION ALL SELECT 'airline_iata', airline_iata FROM flights
)
SELECT code_kind, code, count(*) AS n_lookup_rows, (
    SELECT count(*) FROM carried AS c WHERE c.code_kind = listed.code_kind AND c.code = listed.code
) AS n_flight_rows
FROM listed
WHERE edition = 'in use' AND code IS NOT NULL
GROUP BY code_kind, code
HAVING count(*) > 1
