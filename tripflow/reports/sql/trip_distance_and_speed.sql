WITH placed AS MATERIALIZED (
    SELECT * FROM trips
    WHERE ended_at > started_at
        AND start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180 AND NOT (start_lat = 0 AND start_lng = 0)
        AND end_lat BETWEEN -90 AND 90 AND end_lng BETWEEN -180 AND 180 AND NOT (end_lat = 0 AND end_lng = 0)
), measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(end_lat - start_lat) / 2), 2)
        + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2), 2)))) AS km
    FROM placed
)
SELECT strftime(started_at, '%Y-%m') AS month, member_casual AS CustomerType, rideable_type AS RideableType,
    count(*) AS trips, sum(km) AS total_km, avg(km) AS mean_km, max(km) AS max_km,
    sum(km) / (sum(epoch_us(ended_at) - epoch_us(started_at)) / 3600e6) AS speed_kmh
FROM measured
GROUP BY ALL
