-- uses: checked_feed_lines
SELECT
    line_id,
    snapshot_ts,
    document ->> 'id' AS id,
    document ->> 'icao_24bit' AS icao_24bit,
    document ->> 'registration' AS registration,
    document ->> 'aircraft_code' AS aircraft_code,
    document ->> 'origin_airport_iata' AS origin_airport_iata,
    document ->> 'destination_airport_iata' AS destination_airport_iata,
    document ->> 'airline_icao' AS airline_icao,
    document ->> 'airline_iata' AS airline_iata,
    document ->> 'flight_number' AS flight_number,
    document ->> 'callsign' AS callsign,
    document ->> 'squawk' AS squawk,
    CAST(document ->> 'on_ground' AS BIGINT) AS on_ground,
    CAST(document ->> 'latitude' AS DOUBLE) AS latitude,
    CAST(document ->> 'longitude' AS DOUBLE) AS longitude,
    CAST(document ->> 'altitude' AS BIGINT) AS altitude,
    CAST(document ->> 'ground_speed' AS BIGINT) AS ground_speed,
    CAST(document ->> 'vertical_speed' AS BIGINT) AS vertical_speed,
    CAST(document ->> 'heading' AS BIGINT) AS heading,
    CAST(document ->> 'position_time' AS BIGINT) AS position_time
FROM checked_feed_lines
WHERE document IS NOT NULL
