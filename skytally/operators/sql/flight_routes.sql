-- uses: located_flights
SELECT
    origin_airport_iata, destination_airport_iata, record_id,
    destination_latitude_deg, destination_longitude_deg, destination_airport_continent,
    origin_latitude_deg, origin_longitude_deg, origin_airport_continent,
    distance
FROM located_flights
WHERE edition = 'in use'
