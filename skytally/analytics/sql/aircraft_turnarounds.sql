-- uses: flight_legs
SELECT
    registration,
    id AS inbound_id,
    lead(id) OVER aircraft AS outbound_id,
    destination_airport_iata AS airport_iata,
    (epoch_us(lead(first_airborne) OVER aircraft) - epoch_us(last_airborne)) / 60e6 AS gap_minutes,
    destination_airport_iata = lead(origin_airport_iata) OVER aircraft AS same_airport
FROM flight_legs
WHERE registration IS NOT NULL AND first_airborne IS NOT NULL
WINDOW aircraft AS (PARTITION BY registration ORDER BY first_airborne, id)
QUALIFY outbound_id IS NOT NULL
