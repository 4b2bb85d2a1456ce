WITH seen (station_id, name, day) AS (
    SELECT start_station_id, start_station_name, started_at::DATE FROM trips
    UNION ALL
    SELECT end_station_id, end_station_name, started_at::DATE FROM trips
), daily AS (
    SELECT station_id, day, name
    FROM seen WHERE station_id IS NOT NULL AND name IS NOT NULL AND day IS NOT NULL GROUP BY station_id, day, name
    QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY count(*) DESC, name) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day)
        - row_number() OVER (PARTITION BY station_id, name ORDER BY day) AS island
    FROM daily
)
SELECT station_id, (row_number() OVER versions)::INTEGER AS version, name AS station_name, min(day) AS valid_from,
    lead(min(day)) OVER versions AS valid_to, count(*) AS active_days
FROM islands
GROUP BY station_id, name, island
WINDOW versions AS (PARTITION BY station_id ORDER BY min(day))
