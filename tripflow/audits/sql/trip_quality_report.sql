SELECT strftime(started_at, '%Y-%m') AS start_month, count(*) AS trips,
    count(*) FILTER (ride_id IS NULL) AS no_ride_id,
    count(*) FILTER (started_at IS NULL OR ended_at IS NULL) AS missing_time,
    count(*) FILTER (ended_at < started_at) AS negative_duration,
    count(*) FILTER (ended_at >= started_at AND ended_at < started_at + INTERVAL 60 SECOND) AS under_a_minute,
    count(*) FILTER (ended_at > started_at + INTERVAL 24 HOUR) AS over_a_day,
    count(*) FILTER (coalesce(start_station_name, '') = '' OR coalesce(start_station_id, '') = '') AS no_start_station,
    count(*) FILTER (coalesce(end_station_name, '') = '' OR coalesce(end_station_id, '') = '') AS no_end_station,
    count(*) FILTER ((
        start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180 AND NOT (start_lat = 0 AND start_lng = 0)
        AND end_lat BETWEEN -90 AND 90 AND end_lng BETWEEN -180 AND 180 AND NOT (end_lat = 0 AND end_lng = 0)
    ) IS NOT TRUE) AS bad_position,
    count(*) FILTER ((member_casual IN ('member', 'casual')) IS NOT TRUE) AS unknown_rider
FROM trips
GROUP BY ALL
