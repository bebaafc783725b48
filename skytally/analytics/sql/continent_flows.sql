-- uses: enriched_flights
SELECT
    breakdown,
    CASE WHEN breakdown IN ('pair', 'origin') THEN f.origin_airport_continent END
        AS origin_airport_continent,
    CASE WHEN breakdown IN ('pair', 'destination') THEN f.destination_airport_continent END
        AS destination_airport_continent,
    count(*) AS n_rows,
    count(DISTINCT id) AS n_flights,
    avg(distance) FILTER (distance > 0) AS distance_mean
FROM (
    SELECT *, unnest(['pair', 'origin', 'destination', 'total']) AS breakdown FROM enriched_flights
) AS f
GROUP BY 1, 2, 3
