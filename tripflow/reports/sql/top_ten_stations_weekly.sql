WITH weekly AS (
    SELECT *, (started_at::DATE - dayofweek(started_at)::INTEGER)::TIMESTAMP AS WEEK FROM trips
), visits (direction, Station, WEEK) AS (
    SELECT 'start', start_station_name, WEEK FROM weekly
    UNION ALL
    SELECT 'end', end_station_name, WEEK FROM weekly
), ranked AS (
    SELECT direction, WEEK, (row_number() OVER league)::INTEGER AS position, Station, count(*) AS TripsCount
    FROM visits WHERE Station IS NOT NULL AND WEEK IS NOT NULL GROUP BY direction, WEEK, Station
    WINDOW league AS (PARTITION BY direction, WEEK ORDER BY count(*) DESC, Station)
)
SELECT now.*, before.position AS previous_position
FROM ranked now
LEFT JOIN ranked before ON before.direction = now.direction AND before.Station = now.Station
    AND before.WEEK = now.WEEK - INTERVAL 7 DAY
WHERE now.position <= 10
