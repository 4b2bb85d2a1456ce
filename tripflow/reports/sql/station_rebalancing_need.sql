WITH events (Station, instant, change) AS (
    SELECT start_station_name, started_at, -1 FROM trips
    UNION ALL
    SELECT end_station_name, ended_at, 1 FROM trips
), balances AS (
    SELECT *, instant::DATE AS day, sum(change) OVER (PARTITION BY Station, instant::DATE ORDER BY instant) AS balance
    FROM events WHERE Station IS NOT NULL AND instant IS NOT NULL
)
SELECT Station, day, count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
    greatest(-min(balance), 0)::BIGINT AS bikes_needed, greatest(max(balance), 0)::BIGINT AS docks_needed
FROM balances
GROUP BY ALL
