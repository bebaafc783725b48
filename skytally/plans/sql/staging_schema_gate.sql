-- uses: checked_feed_lines
SELECT
    file_name,
    count(*) FILTER (payload <> '') AS n_lines,
    count(*) FILTER (unfit) AS n_unfit,
    min(line_id) FILTER (unfit) AS first_unfit_line,
    n_unfit = 0 AS accepted,
    if(accepted, n_lines, 0) AS n_staged
FROM (SELECT *, payload <> '' AND (document ->> 'id') IS NULL AS unfit FROM checked_feed_lines)
GROUP BY file_name
