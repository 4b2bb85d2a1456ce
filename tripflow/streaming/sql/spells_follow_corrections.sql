-- Each station's spells of departures, after every ride's newest delivery has replaced its stored rows.
WITH newest AS (
    SELECT DISTINCT * EXCLUDE (load_month)
    FROM staged_trips
    WHERE ride_id IS NOT NULL
    QUALIFY load_month = max(load_month) OVER (PARTITION BY ride_id)
),
corrected AS (
    SELECT start_station_name, started_at FROM trips ANTI JOIN newest USING (ride_id)
    UNION ALL
    SELECT start_station_name, started_at FROM newest
),
instants AS (
    SELECT start_station_name AS Station, started_at, count(*) AS departures
    FROM corrected
    WHERE start_station_name IS NOT NULL AND started_at IS NOT NULL
    GROUP BY ALL
),
pauses AS (
    SELECT *, epoch_us(started_at) - lag(epoch_us(started_at)) OVER (PARTITION BY Station ORDER BY started_at) AS pause
    FROM instants
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (PARTITION BY Station ORDER BY started_at) AS spell
    FROM pauses
)
SELECT
    Station,
    min(started_at) AS first_departure,
    max(started_at) AS last_departure,
    CAST(sum(departures) AS BIGINT) AS departures
FROM numbered
GROUP BY Station, spell
