-- uses: enriched_editions
SELECT * EXCLUDE (edition) FROM enriched_editions WHERE edition = 'in use'
