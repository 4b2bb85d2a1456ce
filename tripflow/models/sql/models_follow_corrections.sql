WITH merged AS (
    SELECT * FROM trips
    UNION ALL
    SELECT DISTINCT * EXCLUDE (load_month)
    FROM staged_trips s
    WHERE load_month = '2021-06' AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.ride_id = s.ride_id)
), corrected AS (
    SELECT * FROM merged m WHERE NOT EXISTS (SELECT 1 FROM staged_trips s WHERE s.ride_id = m.ride_id)
    UNION ALL
    SELECT DISTINCT * EXCLUDE (load_month)
    FROM staged_trips s
    WHERE load_month = (SELECT max(load_month) FROM staged_trips other WHERE other.ride_id = s.ride_id)
), remaining AS (
    SELECT * FROM corrected WHERE strftime(started_at, '%Y-%m') IS DISTINCT FROM '2021-03'
), reloaded AS (
    SELECT * FROM remaining
    UNION ALL
    SELECT DISTINCT * EXCLUDE (load_month)
    FROM staged_trips s
    WHERE strftime(started_at, '%Y-%m') = '2021-03'
        AND NOT EXISTS (SELECT 1 FROM remaining r WHERE r.ride_id = s.ride_id)
), fields AS (
    SELECT *, member_casual AS CustomerType, rideable_type AS RideableType,
        (started_at::DATE - dayofweek(started_at)::INTEGER)::TIMESTAMP AS week,
        (epoch_us(ended_at) - epoch_us(started_at)) // 60000000 AS minutes
    FROM reloaded
)
SELECT model, CustomerType, RideableType, DayOfWeek, Station, Period, TripsCount, TripDurationMins
FROM (
    SELECT 'Avg_Trip_Duration_DOW' AS model, CustomerType, RideableType, dayname(started_at) AS DayOfWeek,
        (sign(sum(minutes)) * ((200 * abs(sum(minutes)) + count(minutes))
            // (2 * nullif(count(minutes), 0))))::DOUBLE / 100
            AS TripDurationMins
    FROM fields GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'Top_Start_Stations_Weekly' AS model, start_station_name AS Station, week AS Period, count(*) AS TripsCount
    FROM fields GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'Top_End_Stations_Weekly' AS model, end_station_name AS Station, week AS Period, count(*) AS TripsCount
    FROM fields GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'Trips_Count_Per_Customer_Bike_Daily' AS model, CustomerType, RideableType,
        started_at::DATE::TIMESTAMP AS Period, count(*) AS TripsCount
    FROM fields GROUP BY ALL
)
