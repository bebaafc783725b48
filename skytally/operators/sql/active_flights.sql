-- uses: enriched_flights
SELECT * FROM enriched_flights WHERE on_ground = 0
