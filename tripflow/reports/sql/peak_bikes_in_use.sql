WITH rides AS (
    SELECT started_at::TIMESTAMP AS began, ended_at::TIMESTAMP AS ended FROM trips WHERE ended_at > started_at
), events (instant, change) AS (
    SELECT began, 1 FROM rides
    UNION ALL
    SELECT ended, -1 FROM rides
    UNION ALL
    SELECT unnest(generate_series(min(began)::DATE, max(ended)::DATE, INTERVAL 1 DAY)), 0 FROM rides
), levels AS (
    SELECT instant, (sum(sum(change)) OVER (ORDER BY instant))::BIGINT AS bikes FROM events GROUP BY instant
)
SELECT instant::DATE AS day, max(bikes) AS peak_trips, first(instant ORDER BY bikes DESC, instant) AS peak_at,
    first(bikes ORDER BY instant) AS at_midnight
FROM levels
GROUP BY ALL
HAVING peak_trips > 0
