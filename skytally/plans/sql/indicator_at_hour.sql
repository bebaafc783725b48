-- uses: indicator_history
SELECT *
FROM indicator_history
WHERE date_heure >= TIMESTAMPTZ '2024-01-02 14:00:00+00'
  AND date_heure < TIMESTAMPTZ '2024-01-02 15:00:00+00'
