-- uses: indicator_history, restated_figures
SELECT
    coalesce(a.date_heure, b.date_heure) AS date_heure,
    coalesce(a.indicator, b.indicator) AS indicator,
    coalesce(a.scope, b.scope) AS scope,
    coalesce(a.subject, b.subject) AS subject,
    a.metric AS old_metric,
    b.metric AS new_metric
FROM (SELECT DISTINCT * FROM indicator_history) AS a
FULL JOIN (SELECT DISTINCT * FROM restated_figures) AS b
    ON a.date_heure = b.date_heure
    AND a.indicator = b.indicator
    AND a.scope IS NOT DISTINCT FROM b.scope
    AND a.subject IS NOT DISTINCT FROM b.subject
WHERE a.metric IS NULL OR b.metric IS NULL OR abs(a.metric - b.metric) > 0.01
