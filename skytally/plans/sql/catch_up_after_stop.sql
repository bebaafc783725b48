-- uses: indicator_history
SELECT *, CASE
    WHEN date_heure IN (
        SELECT snapshot_ts FROM flights WHERE received_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    ) THEN 2 ELSE 1
END AS computed_in
FROM indicator_history
