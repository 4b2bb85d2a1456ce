WITH weekly AS (
    SELECT *, (started_at::DATE - dayofweek(started_at)::INTEGER)::TIMESTAMP AS WEEK FROM trips
), visits (direction, Station, WEEK) AS (
    SELECT 'start', start_station_name, WEEK FROM weekly
    UNION ALL
    SELECT 'end', end_station_name, WEEK FROM weekly
)
SELECT *, count(*) AS TripsCount FROM visits GROUP BY ALL
