WITH calendar AS (
    SELECT unnest(generate_series(min(started_at::DATE), max(started_at::DATE), INTERVAL 1 DAY))::DATE AS date
    FROM trips
), daily AS (
    SELECT member_casual, rideable_type, started_at::DATE AS date, count(*) AS n
    FROM trips WHERE started_at IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT DISTINCT member_casual, rideable_type, unnest((SELECT list(date) FROM calendar)) AS date
    FROM (SELECT DISTINCT member_casual, rideable_type FROM daily)
)
SELECT g.member_casual AS CustomerType, g.rideable_type AS RideableType, g.date::TIMESTAMP AS Day,
    coalesce(n, 0) AS TripsCount,
    avg(coalesce(n, 0)) OVER (series ROWS 6 PRECEDING) AS average_7_days,
    (sum(coalesce(n, 0)) OVER series)::BIGINT AS running_total
FROM grid g
LEFT JOIN daily d ON d.date = g.date AND d.member_casual IS NOT DISTINCT FROM g.member_casual
    AND d.rideable_type IS NOT DISTINCT FROM g.rideable_type
WINDOW series AS (PARTITION BY g.member_casual, g.rideable_type ORDER BY g.date)
