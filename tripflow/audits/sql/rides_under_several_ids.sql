SELECT min(ride_id) AS first_ride_id, max(ride_id) AS last_ride_id, count(DISTINCT ride_id) AS ride_ids,
    count(*) AS stored_rows, started_at, ended_at, start_station_name
FROM trips
WHERE ride_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL
GROUP BY rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id,
    start_lat, start_lng, end_lat, end_lng, member_casual
HAVING ride_ids > 1
