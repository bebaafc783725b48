-- uses: placed_sightings
SELECT
    CAST(timezone('UTC', snapshot_ts) AS DATE) AS flight_day,
    CAST(CASE latitude WHEN 90 THEN 89 ELSE floor(latitude) END AS INTEGER) AS lat_cell,
    CAST(CASE longitude WHEN 180 THEN -180 ELSE floor(longitude) END AS INTEGER) AS lon_cell,
    count(*) AS n_sightings,
    count(DISTINCT id) AS n_flights,
    avg(altitude) AS mean_altitude
FROM placed_sightings
WHERE on_ground = 0
GROUP BY ALL
