-- uses: route_distances
WITH RECURSIVE links AS (
    SELECT origin_airport_iata AS source, destination_airport_iata AS target,
        CAST(distance AS DOUBLE) AS km
    FROM route_distances
    WHERE source <> target AND distance IS NOT NULL
), hub AS (
    SELECT source AS hub_iata FROM links GROUP BY source ORDER BY count(*) DESC, source LIMIT 1
), best (node, min_legs, min_km) USING KEY (node) AS (
    SELECT hub_iata, 0, CAST(0 AS DOUBLE) FROM hub
    UNION ALL
    SELECT target, least(min(best.min_legs + 1), min(known.min_legs)), min(best.min_km + km)
    FROM best
    JOIN links ON source = best.node
    LEFT JOIN recurring.best AS known ON known.node = target
    WHERE known.node IS NULL OR best.min_km + km < known.min_km
    GROUP BY target
)
SELECT (SELECT hub_iata FROM hub) AS hub_iata, node AS airport_iata, min_legs, min_km FROM best
