WITH RECURSIVE points (lat, lng, station_id, is_start) AS (
    SELECT start_lat, start_lng, start_station_id, true FROM trips
    UNION ALL
    SELECT end_lat, end_lng, end_station_id, false FROM trips
), dense AS (
    SELECT floor(lat * 1024)::INTEGER AS y, floor(lng * 1024)::INTEGER AS x, count(*) AS n,
        sum(lat) AS lat_sum, sum(lng) AS lng_sum
    FROM points
    WHERE station_id IS NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
    GROUP BY y, x
    QUALIFY n * count(*) OVER () >= 3 * sum(n) OVER ()
), reaches (from_y, from_x, y, x) AS (
    SELECT y, x, y, x FROM dense
    UNION
    SELECT from_y, from_x, d.y, d.x
    FROM reaches r JOIN dense d ON d.y BETWEEN r.y - 1 AND r.y + 1 AND d.x BETWEEN r.x - 1 AND r.x + 1
), labelled AS (
    SELECT y, x, min([from_y, from_x]) AS corner FROM reaches GROUP BY ALL
)
SELECT corner[1] AS cell_row, corner[2] AS cell_col, count(*) AS cells, sum(n)::BIGINT AS points,
    sum(lat_sum) / sum(n) AS lat, sum(lng_sum) / sum(n) AS lng
FROM dense JOIN labelled USING (y, x)
GROUP BY corner
