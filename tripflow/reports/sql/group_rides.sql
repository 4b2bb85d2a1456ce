WITH rides AS MATERIALIZED (
    SELECT row_number() OVER () AS ride, ride_id, started_at, start_station_name, end_station_name,
        epoch_us(started_at) AS began, epoch_us(ended_at) AS ended
    FROM trips
)
SELECT a.ride_id, a.started_at, a.start_station_name, a.end_station_name, count(*) AS companions
FROM rides a
JOIN rides b ON a.ride <> b.ride AND a.start_station_name = b.start_station_name
    AND a.end_station_name = b.end_station_name
    AND abs(a.began - b.began) <= 60000000 AND abs(a.ended - b.ended) <= 60000000
GROUP BY a.ride, a.ride_id, a.started_at, a.start_station_name, a.end_station_name
