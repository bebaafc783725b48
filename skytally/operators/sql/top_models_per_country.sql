-- uses: enriched_flights
SELECT snapshot_ts, airline_country, aircraft_name, count(*) AS number_of_flights
FROM enriched_flights
WHERE airline_country IS NOT NULL AND aircraft_name IS NOT NULL
GROUP BY snapshot_ts, airline_country, aircraft_name
QUALIFY 3 >= row_number() OVER (
    PARTITION BY snapshot_ts, airline_country ORDER BY number_of_flights DESC, aircraft_name)
