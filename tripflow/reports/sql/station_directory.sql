WITH seen (station_id, name, lat, lng, started_at, is_start) AS (
    SELECT start_station_id, start_station_name, start_lat, start_lng, started_at, true FROM trips
    UNION ALL
    SELECT end_station_id, end_station_name, end_lat, end_lng, started_at, false FROM trips
), usual AS (
    SELECT station_id, name AS station_name
    FROM seen WHERE name IS NOT NULL GROUP BY station_id, name
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, name) = 1
), checked AS (
    SELECT *, lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0) AS is_valid FROM seen
)
SELECT station_id, station_name, count(DISTINCT name) AS names,
    quantile_disc(lat, 0.5) FILTER (is_valid) AS lat, quantile_disc(lng, 0.5) FILTER (is_valid) AS lng,
    min(started_at) AS first_seen, max(started_at) AS last_seen,
    count(*) FILTER (is_start) AS departures, count(*) FILTER (NOT is_start) AS arrivals
FROM checked LEFT JOIN usual USING (station_id)
WHERE station_id IS NOT NULL
GROUP BY station_id, station_name
