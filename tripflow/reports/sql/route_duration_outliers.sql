WITH timed AS (
    SELECT ride_id, started_at, start_station_name, end_station_name,
        (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS seconds
    FROM trips
    WHERE seconds IS NOT NULL
), routes AS (
    SELECT start_station_name, end_station_name, list_sort(list(seconds))[(count(*) + 3) // 4] AS q1_seconds,
        list_sort(list(seconds))[(3 * count(*) + 3) // 4] AS q3_seconds
    FROM timed GROUP BY start_station_name, end_station_name HAVING count(*) >= 8
)
SELECT *, if(seconds > q3_seconds, 'long', 'short') AS kind
FROM timed JOIN routes USING (start_station_name, end_station_name)
WHERE seconds > q3_seconds + 3 * (q3_seconds - q1_seconds) OR seconds < q1_seconds - 3 * (q3_seconds - q1_seconds)
