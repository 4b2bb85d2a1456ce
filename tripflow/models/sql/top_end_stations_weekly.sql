SELECT end_station_name AS Station, (started_at::DATE - dayofweek(started_at)::INTEGER)::TIMESTAMP AS WEEK,
    count(*) AS TripsCount
FROM trips
GROUP BY ALL
ORDER BY WEEK NULLS FIRST, TripsCount DESC, Station NULLS FIRST
