WITH calendar AS (
    SELECT unnest(generate_series(min(started_at::DATE), max(started_at::DATE), INTERVAL 1 DAY))::DATE AS date
    FROM trips
), weekdays AS (
    SELECT dayname(date) AS DayOfWeek, count(*) AS days FROM calendar GROUP BY ALL
), hourly AS (
    SELECT member_casual AS CustomerType, dayname(started_at) AS DayOfWeek, hour(started_at)::INTEGER AS hour,
        count(*) AS TripsCount
    FROM trips WHERE started_at IS NOT NULL GROUP BY ALL
)
SELECT hourly.*, TripsCount / days AS trips_per_day,
    TripsCount / sum(TripsCount) OVER (PARTITION BY CustomerType) AS share
FROM hourly JOIN weekdays USING (DayOfWeek)
