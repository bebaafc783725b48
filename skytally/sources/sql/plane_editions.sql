-- The aircraft model lookup: the edition in use and the next one.
-- uses: lookup_file_records
SELECT edition, nullif(nullif(aircraft_name, ''), '\N') AS aircraft_name, aircraft_code
FROM (
    SELECT 'in use' AS edition, aircraft_name, aircraft_code FROM planes
    UNION ALL
    SELECT 'next', fields[1], fields[3] FROM lookup_file_records WHERE lookup = 'planes'
)
WHERE aircraft_code NOT IN ('', '\N')
