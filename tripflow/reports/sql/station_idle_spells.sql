WITH active (Station, day) AS (
    SELECT start_station_name, started_at::DATE FROM trips
    UNION
    SELECT end_station_name, ended_at::DATE FROM trips
)
SELECT a.Station, a.day + 1 AS first_idle_day, b.day - 1 AS last_idle_day, (b.day - a.day - 1)::INTEGER AS idle_days
FROM active a ASOF JOIN active b ON a.Station = b.Station AND a.day < b.day
WHERE b.day - a.day > 7
