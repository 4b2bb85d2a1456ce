WITH starts AS MATERIALIZED (
    SELECT * FROM trips
    WHERE start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180 AND NOT (start_lat = 0 AND start_lng = 0)
), stations AS (
    SELECT start_station_id AS station_id, quantile_disc(start_lat, 0.5) AS lat, quantile_disc(start_lng, 0.5) AS lng
    FROM starts WHERE start_station_id IS NOT NULL GROUP BY ALL
), dockless AS (
    SELECT ride_id, started_at, start_lat, start_lng FROM starts WHERE start_station_id IS NULL
), nearest AS (
    SELECT start_lat, start_lng, station_id,
        1000 * 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - start_lat) / 2), 2)
            + cos(radians(start_lat)) * cos(radians(lat)) * pow(sin(radians(lng - start_lng) / 2), 2)))) AS metres
    FROM (SELECT DISTINCT start_lat, start_lng FROM dockless)
    JOIN stations ON lat BETWEEN start_lat - 0.005 AND start_lat + 0.005
    WHERE metres <= 500
    QUALIFY row_number() OVER (PARTITION BY start_lat, start_lng ORDER BY metres, station_id) = 1
)
SELECT * FROM dockless LEFT JOIN nearest USING (start_lat, start_lng)
