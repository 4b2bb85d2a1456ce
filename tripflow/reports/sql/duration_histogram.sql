SELECT *, sum(TripsCount) OVER (PARTITION BY CustomerType, RideableType ORDER BY from_minutes)
    / sum(TripsCount) OVER (PARTITION BY CustomerType, RideableType) AS cumulative_share
FROM (
    SELECT member_casual AS CustomerType, rideable_type AS RideableType,
        least((epoch_us(ended_at) - epoch_us(started_at)) // 300000000 * 5, 120)::INTEGER AS from_minutes,
        count(*) AS TripsCount
    FROM trips
    WHERE ended_at >= started_at
    GROUP BY ALL
)
