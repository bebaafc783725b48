-- uses: clean_flights, enriched_flights, airline_editions
WITH best AS (
    SELECT e.*
    FROM enriched_flights AS e
    JOIN (SELECT DISTINCT record_id, airline_icao FROM flights) AS f USING (record_id)
    LEFT JOIN airline_editions AS by_icao
        ON by_icao.edition = 'in use'
        AND by_icao.airline_icao = f.airline_icao
        AND by_icao.airline_name IS NOT DISTINCT FROM e.airline_name
        AND by_icao.airline_country IS NOT DISTINCT FROM e.airline_country
    QUALIFY 1 = row_number() OVER (PARTITION BY record_id ORDER BY
        origin_latitude_deg, origin_longitude_deg, origin_airport_continent,
        destination_latitude_deg, destination_longitude_deg, destination_airport_continent,
        aircraft_name, by_icao.airline_icao IS NULL, e.airline_name, e.airline_country)
)
SELECT best.* FROM clean_flights JOIN best USING (record_id)
