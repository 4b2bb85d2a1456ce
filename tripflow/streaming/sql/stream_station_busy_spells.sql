WITH marked AS (
    SELECT start_station_name AS Station, started_at,
        started_at > lag(started_at) OVER (PARTITION BY start_station_name ORDER BY started_at) + INTERVAL 30 MINUTE
            AS opens
    FROM trips WHERE started_at IS NOT NULL AND start_station_name IS NOT NULL
)
SELECT Station, min(started_at) AS first_departure, max(started_at) AS last_departure, count(*) AS departures
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY Station ORDER BY started_at) AS spell FROM marked)
GROUP BY Station, spell
