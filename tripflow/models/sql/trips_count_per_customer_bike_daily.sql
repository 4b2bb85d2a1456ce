SELECT member_casual AS CustomerType, rideable_type AS RideableType, started_at::DATE::TIMESTAMP AS Day,
    count(*) AS TripsCount
FROM trips
GROUP BY ALL
ORDER BY Day NULLS FIRST, CustomerType NULLS FIRST, RideableType NULLS FIRST
