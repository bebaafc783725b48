-- uses: airport_editions
WITH old_entries AS (
    SELECT DISTINCT * EXCLUDE (edition) FROM airport_editions WHERE edition = 'in use'
), new_entries AS (
    SELECT DISTINCT * EXCLUDE (edition) FROM airport_editions WHERE edition = 'next'
), differences AS (
    (FROM old_entries EXCEPT FROM new_entries) UNION (FROM new_entries EXCEPT FROM old_entries)
)
SELECT *, CASE
    WHEN iata_code NOT IN (SELECT iata_code FROM old_entries) THEN 'inserted'
    WHEN iata_code IN (SELECT iata_code FROM differences) THEN 'updated'
    ELSE 'unchanged'
END AS outcome
FROM new_entries
UNION ALL
SELECT *, 'retained' FROM old_entries ANTI JOIN new_entries USING (iata_code)
