WITH slotted AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, started_at::TIMESTAMP) AS slot
    FROM trips WHERE started_at IS NOT NULL AND start_station_name IS NOT NULL
)
SELECT start_station_name AS Station, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS departures, count(*) FILTER (rideable_type = 'electric_bike') AS electric_departures
FROM (SELECT *, unnest([slot, slot - INTERVAL 30 MINUTE]) AS window_start FROM slotted)
GROUP BY ALL
