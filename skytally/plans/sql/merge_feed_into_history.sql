-- uses: sightings, ingest_feed_records
WITH kept AS (
    SELECT * EXCLUDE (record_id, received_ts) FROM sightings
), delivered AS (
    SELECT * EXCLUDE (line_id)
    FROM ingest_feed_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_ts ORDER BY line_id DESC) = 1
)
SELECT *, 'inserted' AS outcome FROM delivered ANTI JOIN kept USING (id, snapshot_ts)
UNION ALL
SELECT *, 'updated' FROM (FROM delivered EXCEPT FROM kept) SEMI JOIN kept USING (id, snapshot_ts)
UNION ALL
SELECT *, 'unchanged' FROM (FROM delivered INTERSECT FROM kept)
UNION ALL
SELECT *, 'unchanged' FROM kept ANTI JOIN delivered USING (id, snapshot_ts)
