SELECT member_casual AS CustomerType, rideable_type AS RideableType, dayname(started_at) AS DayOfWeek,
    (sign(sum(minutes)) * ((200 * abs(sum(minutes)) + count(minutes)) // (2 * nullif(count(minutes), 0))))::DOUBLE / 100
        AS TripDurationMins
FROM (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) // 60000000 AS minutes FROM trips)
GROUP BY ALL
ORDER BY CustomerType NULLS FIRST, RideableType NULLS FIRST, DayOfWeek NULLS FIRST
