-- The indicator history under the next edition of the lookups.
-- uses: alternative_figures
SELECT * EXCLUDE (variant) FROM alternative_figures WHERE variant = 'next'
