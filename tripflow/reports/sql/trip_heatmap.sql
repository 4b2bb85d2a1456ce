WITH points (lat, lng, station_id, is_start) AS (
    SELECT start_lat, start_lng, start_station_id, true FROM trips
    UNION ALL
    SELECT end_lat, end_lng, end_station_id, false FROM trips
)
SELECT floor(lat * 256)::INTEGER AS cell_row, floor(lng * 256)::INTEGER AS cell_col,
    count(*) FILTER (is_start) AS starts, count(*) FILTER (NOT is_start) AS ends,
    count(*) FILTER (is_start AND station_id IS NULL) AS dockless_starts,
    count(*) FILTER (NOT is_start AND station_id IS NULL) AS dockless_ends
FROM points
WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
GROUP BY ALL
