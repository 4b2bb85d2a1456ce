WITH merged AS (
    SELECT *, true AS is_old FROM trips
    UNION ALL
    SELECT DISTINCT * EXCLUDE (load_month), false FROM staged_trips s
    WHERE load_month = '2021-06' AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.ride_id = s.ride_id)
), fields AS (
    SELECT *, (started_at::DATE - dayofweek(started_at)::INTEGER)::TIMESTAMP AS week FROM merged
), counted AS (
    SELECT 'Top_Start_Stations_Weekly' AS model, start_station_name AS Station, week AS Period, is_old FROM fields
    UNION ALL BY NAME
    SELECT 'Top_End_Stations_Weekly' AS model, end_station_name AS Station, week AS Period, is_old FROM fields
    UNION ALL BY NAME
    SELECT 'Trips_Count_Per_Customer_Bike_Daily' AS model, member_casual AS CustomerType,
        rideable_type AS RideableType, started_at::DATE::TIMESTAMP AS Period, is_old
    FROM fields
)
SELECT model, Station, CustomerType, RideableType, Period, count(*) FILTER (is_old) AS count_before,
    count(*) AS TripsCount
FROM counted
GROUP BY ALL
HAVING TripsCount > count_before
