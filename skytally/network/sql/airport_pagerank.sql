-- Two hundred steps of the traveller's walk leave an error far below 1e-12.
-- uses: known_route_flights
WITH RECURSIVE links AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY source) AS share
    FROM (
        SELECT origin_airport_iata AS source, destination_airport_iata AS target,
            count(DISTINCT id) AS weight
        FROM known_route_flights
        WHERE id IS NOT NULL AND source <> target
        GROUP BY ALL
    )
), nodes AS (
    SELECT node, count(*) OVER () AS n
    FROM (SELECT source AS node FROM links UNION SELECT target FROM links)
), walk (step, node, score) AS (
    SELECT 0, node, 1 / n FROM nodes
    UNION ALL
    SELECT max(step) OVER () + 1 AS next_step, nodes.node,
        coalesce(inflow, 0) + (1 - sum(inflow) OVER ()) / n
    FROM nodes
    LEFT JOIN (
        SELECT step, target, 0.85 * sum(score * share) AS inflow
        FROM walk JOIN links ON source = walk.node
        GROUP BY ALL
    ) ON target = nodes.node
    QUALIFY next_step <= 200
)
SELECT node AS airport_iata, score FROM walk WHERE step = 200
