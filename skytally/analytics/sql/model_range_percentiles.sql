-- uses: enriched_flights
SELECT aircraft_name, count(*) AS n_legs,
    quantile_cont(km, 0.1) AS km_p10, quantile_cont(km, 0.5) AS km_p50,
    quantile_cont(km, 0.9) AS km_p90, max(km) AS km_max
FROM (SELECT DISTINCT id, aircraft_name, CAST(distance AS DOUBLE) AS km FROM enriched_flights)
WHERE id IS NOT NULL AND aircraft_name IS NOT NULL AND km > 0
GROUP BY ALL
