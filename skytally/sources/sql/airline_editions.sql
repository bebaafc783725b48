-- The airline lookup: the edition in use and the next one.
-- uses: lookup_file_records
SELECT
    edition,
    nullif(nullif(name, ''), '\N') AS airline_name,
    nullif(nullif(iata, ''), '\N') AS airline_iata,
    nullif(nullif(icao, ''), '\N') AS airline_icao,
    nullif(nullif(country, ''), '\N') AS airline_country
FROM (
    SELECT 'in use', airline_name, airline_iata, airline_icao, airline_country FROM airlines
    UNION ALL
    SELECT 'next', fields[2], fields[4], fields[5], fields[7]
    FROM lookup_file_records
    WHERE lookup = 'airlines'
) AS listed (edition, name, iata, icao, country)
WHERE iata NOT IN ('', '\N') OR icao NOT IN ('', '\N')
