WITH weekly AS (
    SELECT *, (started_at::DATE - dayofweek(started_at)::INTEGER)::TIMESTAMP AS WEEK FROM trips
), visits (direction, Station, WEEK) AS (
    SELECT 'start', start_station_name, WEEK FROM weekly
    UNION ALL
    SELECT 'end', end_station_name, WEEK FROM weekly
)
SELECT Station, WEEK, count(*) FILTER (direction = 'start') AS departures,
    count(*) FILTER (direction = 'end') AS arrivals, arrivals - departures AS net_flow
FROM visits
GROUP BY Station, WEEK
