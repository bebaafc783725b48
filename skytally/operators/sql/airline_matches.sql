-- uses: airline_editions
SELECT f.record_id, a.airline_name, a.airline_country, CASE
    WHEN a.airline_icao = f.airline_icao AND a.airline_iata = f.airline_iata THEN 'both'
    WHEN a.airline_icao = f.airline_icao THEN 'icao'
    WHEN a.airline_iata = f.airline_iata THEN 'iata'
    ELSE 'none'
END AS matched_on
FROM flights AS f
LEFT JOIN (SELECT * FROM airline_editions WHERE edition = 'in use') AS a
    ON a.airline_icao = f.airline_icao OR a.airline_iata = f.airline_iata
