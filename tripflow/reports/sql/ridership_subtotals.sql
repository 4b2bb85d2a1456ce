SELECT month, member_casual AS CustomerType, rideable_type AS RideableType,
    grouping(month) = 1 AS all_months, grouping(member_casual) = 1 AS all_customers,
    grouping(rideable_type) = 1 AS all_bikes, count(*) AS TripsCount,
    avg((epoch_us(ended_at) - epoch_us(started_at)) // 60000000) AS mean_minutes
FROM (SELECT *, strftime(started_at, '%Y-%m') AS month FROM trips)
GROUP BY CUBE (month, member_casual, rideable_type)
HAVING count(*) > 0
