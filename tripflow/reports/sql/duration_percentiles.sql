SELECT CustomerType, RideableType, DayOfWeek, len(seconds) AS trips, seconds[1] AS min_seconds,
    seconds[(len(seconds) * 50 + 99) // 100] AS p50_seconds,
    seconds[(len(seconds) * 90 + 99) // 100] AS p90_seconds,
    seconds[(len(seconds) * 99 + 99) // 100] AS p99_seconds,
    seconds[-1] AS max_seconds
FROM (
    SELECT member_casual AS CustomerType, rideable_type AS RideableType, dayname(started_at) AS DayOfWeek,
        list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) // 1000000)) AS seconds
    FROM trips
    WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
    GROUP BY ALL
)
