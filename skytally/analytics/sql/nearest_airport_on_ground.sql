-- A tenth of a degree of latitude is more than 10 km, so the band only spares work.
-- uses: placed_sightings
WITH airfields AS (
    SELECT ident,
    CASE WHEN regexp_full_match(
             latitude_deg, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(TRY_CAST(latitude_deg AS DOUBLE))
         THEN TRY_CAST(latitude_deg AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(
             longitude_deg, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(TRY_CAST(longitude_deg AS DOUBLE))
         THEN TRY_CAST(longitude_deg AS DOUBLE) END AS longitude
    FROM airports
    WHERE ident NOT IN ('', '\N')
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), nearest AS (
    SELECT s.id, s.snapshot_ts, a.ident AS airport_ident,
        2 * 6373 * asin(sqrt(least(1, abs(
            pow(sin((radians(a.latitude) - radians(s.latitude)) / 2), 2)
            + cos(radians(s.latitude)) * cos(radians(a.latitude))
            * pow(sin((radians(a.longitude) - radians(s.longitude)) / 2), 2))))) AS distance_km
    FROM placed_sightings AS s
    JOIN airfields AS a ON a.latitude BETWEEN s.latitude - 0.1 AND s.latitude + 0.1
    WHERE s.on_ground = 1 AND distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY s.id, s.snapshot_ts ORDER BY distance_km, a.ident) = 1
)
SELECT id, snapshot_ts, airport_ident, distance_km
FROM placed_sightings
LEFT JOIN nearest USING (id, snapshot_ts)
WHERE on_ground = 1
