-- uses: indicator_history, alternative_figures
SELECT
    date_heure, indicator, scope, subject,
    max(metric) FILTER (variant = 'published') AS published_metric,
    max(metric) FILTER (variant = 'best match') AS best_match_metric
FROM (
    SELECT 'published' AS variant, * FROM indicator_history
    UNION ALL SELECT * FROM alternative_figures WHERE variant = 'best match'
)
GROUP BY date_heure, indicator, scope, subject
HAVING coalesce(abs(published_metric - best_match_metric) > 0.01, true)
