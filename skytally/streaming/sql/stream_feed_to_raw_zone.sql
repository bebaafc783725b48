-- uses: checked_feed_lines
SELECT
    strftime(timezone('UTC', snapshot_ts), '%Y%m%d%H%M%S%g') AS snapshot_id,
    count(document) AS n_archived,
    count(*) - count(document) AS n_quarantined
FROM checked_feed_lines
GROUP BY ALL
