WITH calendar AS (
    SELECT unnest(generate_series(min(started_at::DATE), max(started_at::DATE), INTERVAL 1 DAY))::DATE AS date
    FROM trips
), daily AS (
    SELECT date AS day, count(started_at) AS TripsCount
    FROM calendar LEFT JOIN trips ON started_at::DATE = date GROUP BY ALL
), judged AS (
    SELECT *, (lag(TripsCount, 7) OVER days + lag(TripsCount, 14) OVER days + lag(TripsCount, 21) OVER days
        + lag(TripsCount, 28) OVER days) / 4 AS expected
    FROM daily WINDOW days AS (ORDER BY day)
)
SELECT *, if(TripsCount < expected, 'low', 'high') AS kind
FROM judged
WHERE TripsCount < expected / 2 OR TripsCount > expected * 2
