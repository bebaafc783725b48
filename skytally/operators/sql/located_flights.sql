-- Routed flights with both airports and the route's length, under each edition of the lookups.
-- uses: clean_flights, airport_editions
SELECT
    f.*,
    d.latitude_deg AS destination_latitude_deg,
    d.longitude_deg AS destination_longitude_deg,
    d.continent AS destination_airport_continent,
    o.latitude_deg AS origin_latitude_deg,
    o.longitude_deg AS origin_longitude_deg,
    o.continent AS origin_airport_continent,
    CASE WHEN o.latitude_deg + o.longitude_deg + d.latitude_deg + d.longitude_deg IS NOT NULL
    THEN CAST(2 * 6373 * asin(sqrt(least(1, abs(
        pow(sin((radians(d.latitude_deg) - radians(o.latitude_deg)) / 2), 2)
        + cos(radians(o.latitude_deg)) * cos(radians(d.latitude_deg))
        * pow(sin((radians(d.longitude_deg) - radians(o.longitude_deg)) / 2), 2)))))
    AS FLOAT) END AS distance
FROM (SELECT *, unnest(['in use', 'next']) AS edition FROM clean_flights) AS f
LEFT JOIN airport_editions AS d
    ON d.edition = f.edition AND d.iata_code = f.destination_airport_iata
LEFT JOIN airport_editions AS o
    ON o.edition = f.edition AND o.iata_code = f.origin_airport_iata
