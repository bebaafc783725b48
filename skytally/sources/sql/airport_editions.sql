-- The airport lookup: the edition in use and the next one.
-- uses: lookup_file_records
SELECT
    edition,
    iata_code,
    CASE WHEN regexp_full_match(
             latitude_deg, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(TRY_CAST(latitude_deg AS FLOAT))
         THEN TRY_CAST(latitude_deg AS FLOAT) END AS latitude_deg,
    CASE WHEN regexp_full_match(
             longitude_deg, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(TRY_CAST(longitude_deg AS FLOAT))
         THEN TRY_CAST(longitude_deg AS FLOAT) END AS longitude_deg,
    continent
FROM (
    SELECT 'in use' AS edition, iata_code, latitude_deg, longitude_deg, continent FROM airports
    UNION ALL
    SELECT 'next', fields[14], fields[5], fields[6], fields[8]
    FROM lookup_file_records
    WHERE lookup = 'airports' AND fields[1] <> 'id'
)
WHERE iata_code NOT IN ('', '\N') AND continent NOT IN ('', '\N')
