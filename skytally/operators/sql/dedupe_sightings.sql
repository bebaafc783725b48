-- uses: sightings
SELECT sightings.*, n_rows, n_versions
FROM sightings
JOIN (
    SELECT id, snapshot_ts, count(*) AS n_rows, count(DISTINCT record_id) AS n_versions
    FROM flights GROUP BY ALL
) USING (id, snapshot_ts)
