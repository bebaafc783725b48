-- uses: placed_sightings, clean_flights
WITH called AS (
    SELECT *, {'lacks_route': record_id NOT IN (SELECT record_id FROM clean_flights), 'id': id} AS rank
    FROM placed_sightings
    WHERE callsign NOT IN ('', 'NaN', 'N/A') AND (latitude <> 0 OR longitude <> 0)
), doubles AS (
    SELECT a.id, callsign, snapshot_ts, first(b.id ORDER BY b.rank) AS main_id
    FROM called AS a
    JOIN called AS b USING (callsign, snapshot_ts)
    WHERE (a.icao_24bit <> b.icao_24bit AND a.icao_24bit NOT IN ('', 'NaN', 'N/A')
           AND b.icao_24bit NOT IN ('', 'NaN', 'N/A')) IS NOT TRUE
      AND (a.registration <> b.registration AND a.registration NOT IN ('', 'NaN', 'N/A')
           AND b.registration NOT IN ('', 'NaN', 'N/A')) IS NOT TRUE
      AND 5 >= 2 * 6373 * asin(sqrt(least(1, abs(
          pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))))
    GROUP BY ALL
)
SELECT id, main_id, callsign,
    count(*) AS n_snapshots, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
FROM doubles
WHERE id <> main_id
GROUP BY ALL
