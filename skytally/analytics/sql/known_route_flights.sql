SELECT *
FROM flights
WHERE origin_airport_iata NOT IN ('', 'NaN', 'N/A')
  AND destination_airport_iata NOT IN ('', 'NaN', 'N/A')
