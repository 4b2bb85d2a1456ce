WITH routes AS (
    SELECT start_station_name AS origin, end_station_name AS destination, count(*) AS TripsCount
    FROM trips WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY ALL
)
SELECT there.*, coalesce(back.TripsCount, 0) AS opposite_trips,
    there.TripsCount / sum(there.TripsCount) OVER (PARTITION BY there.origin) AS share_of_origin,
    (rank() OVER (PARTITION BY there.origin ORDER BY there.TripsCount DESC))::INTEGER AS rank_at_origin
FROM routes there LEFT JOIN routes back ON back.origin = there.destination AND back.destination = there.origin
