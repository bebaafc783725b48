-- The indicator history under the next edition of the lookups, and with one match per flight.
-- uses: enriched_editions, enriched_flights_best_match
WITH wide AS (
    SELECT *, {'variant': edition, 'date_heure': snapshot_ts} AS run
    FROM (
        SELECT * FROM enriched_editions WHERE edition = 'next'
        UNION ALL BY NAME SELECT *, 'best match' AS edition FROM enriched_flights_best_match
    )
), candidates AS (
    SELECT run, 'top_airline' AS indicator, CAST(NULL AS VARCHAR) AS scope,
        airline_name AS subject, CAST(count(airline_name) AS DOUBLE) AS metric
    FROM wide WHERE on_ground = 0 GROUP BY ALL
    UNION ALL
    SELECT run, 'top_regional_airline', origin_airport_continent, airline_name,
        count(airline_name)
    FROM wide
    WHERE on_ground = 0 AND origin_airport_continent = destination_airport_continent
    GROUP BY ALL
    UNION ALL
    SELECT run, 'longest_active_flight', NULL, id, distance
    FROM wide WHERE on_ground = 0 AND distance IS NOT NULL
    UNION ALL
    SELECT run, 'mean_distance_per_continent', origin_airport_continent, NULL, avg(distance)
    FROM wide WHERE distance > 0 GROUP BY ALL
    UNION ALL
    SELECT run, 'top_aircraft_model', NULL, aircraft_name, count(aircraft_name)
    FROM wide WHERE on_ground = 0 GROUP BY ALL
    UNION ALL
    SELECT run, 'top_models_per_airline', airline_name, aircraft_name, count(*)
    FROM wide WHERE airline_name IS NOT NULL AND aircraft_name IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT run, 'most_imbalanced_airport', NULL, code, abs(outbound.n - inbound.n)
    FROM (
        SELECT run, origin_airport_iata AS code, count(id) AS n FROM wide GROUP BY ALL
    ) AS outbound
    JOIN (
        SELECT run, destination_airport_iata AS code, count(id) AS n FROM wide GROUP BY ALL
    ) AS inbound USING (run, code)
)
SELECT run.variant, run.date_heure, indicator, scope, subject, metric
FROM candidates
WINDOW rivals AS (PARTITION BY run, indicator, scope)
QUALIFY CASE
    WHEN indicator IN ('longest_active_flight', 'most_imbalanced_airport')
    THEN metric = max(metric) OVER rivals
    ELSE row_number() OVER (rivals ORDER BY metric DESC, subject)
        <= if(indicator = 'top_models_per_airline', 3, 1)
END
