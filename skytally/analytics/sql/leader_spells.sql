-- uses: top_regional_airline
SELECT continent, min(snapshot_ts) AS spell_start, max(snapshot_ts) AS spell_end, airline_name,
    count(*) AS n_snapshots, max(number_of_flights) AS peak_flights
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY continent ORDER BY snapshot_ts)
        - row_number() OVER (PARTITION BY continent, airline_name ORDER BY snapshot_ts) AS island
    FROM top_regional_airline
    WHERE airline_name IS NOT NULL
)
GROUP BY continent, airline_name, island
