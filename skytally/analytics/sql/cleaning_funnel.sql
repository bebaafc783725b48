-- uses: clean_flights, enriched_flights
SELECT
    snapshot_ts,
    count(*) FILTER (step = 'raw') AS n_raw,
    count(*) FILTER (step = 'routed') AS n_routed,
    count(*) FILTER (step = 'enriched') AS n_enriched,
    count(*) FILTER (on_ground = 0) AS n_active,
    count(*) FILTER (origin_airport_continent = destination_airport_continent) AS n_regional,
    count(*) FILTER (distance > 0) AS n_measured
FROM (
    SELECT 'raw' AS step, snapshot_ts FROM flights
    UNION ALL BY NAME SELECT 'routed' AS step, snapshot_ts FROM clean_flights
    UNION ALL BY NAME SELECT 'enriched' AS step, * FROM enriched_flights
)
GROUP BY snapshot_ts
