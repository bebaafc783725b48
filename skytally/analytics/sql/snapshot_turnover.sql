SELECT
    snapshot_ts,
    previous_ts,
    len(ids) - len(list_intersect(ids, previous_ids)) AS n_new,
    len(list_intersect(ids, previous_ids)) AS n_staying,
    len(previous_ids) - len(list_intersect(ids, previous_ids)) AS n_gone
FROM (
    SELECT *,
        lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts,
        coalesce(lag(ids) OVER (ORDER BY snapshot_ts), []) AS previous_ids
    FROM (SELECT snapshot_ts, list_distinct(list(id)) AS ids FROM flights GROUP BY ALL)
)
