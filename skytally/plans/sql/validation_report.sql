-- uses: indicator_history, continent_names
SELECT
    date_heure,
    unnest(['indicator_missing', 'leader_unnamed', 'regional_leader_unnamed',
        'continent_unlabelled']) AS rule_name,
    unnest([missing, unnamed, regional_unnamed, unlabelled]) AS n_failures,
    missing + unnamed = 0 AS run_passes
FROM (
    SELECT
        date_heure,
        6 - count(DISTINCT indicator) FILTER (indicator <> 'most_imbalanced_airport') AS missing,
        count(*) FILTER (indicator IN ('top_airline', 'top_aircraft_model') AND subject IS NULL)
            AS unnamed,
        count(*) FILTER (indicator = 'top_regional_airline' AND subject IS NULL)
            AS regional_unnamed,
        count(*) FILTER (indicator IN ('top_regional_airline', 'mean_distance_per_continent')
            AND continent_name IS NULL) AS unlabelled
    FROM (SELECT DISTINCT snapshot_ts AS date_heure FROM flights)
    LEFT JOIN indicator_history USING (date_heure)
    LEFT JOIN continent_names ON continent = scope
    GROUP BY date_heure
)
