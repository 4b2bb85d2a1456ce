SELECT ride_id, member_casual AS CustomerType, rideable_type AS RideableType,
    start_station_name AS StartStation, end_station_name AS EndStation,
    dayname(started_at) AS DayOfWeek,
    started_at::DATE::TIMESTAMP AS Day,
    (started_at::DATE - dayofweek(started_at)::INTEGER)::TIMESTAMP AS WEEK,
    (epoch_us(ended_at) - epoch_us(started_at)) // 60000000 AS DurationMins
FROM trips
