SELECT start_station_name AS Station, count(*) AS departures,
    count(*) FILTER (member_casual = 'member') AS members,
    count(*) FILTER (member_casual = 'casual') AS casuals,
    count(*) FILTER (member_casual IS NULL OR member_casual NOT IN ('member', 'casual')) AS other_riders,
    count(*) FILTER (rideable_type = 'electric_bike') / count(*) AS electric_share,
    count(*) FILTER (dayname(started_at) IN ('Saturday', 'Sunday')) / count(*) AS weekend_share,
    count(*) FILTER (end_station_name = start_station_name) / count(*) AS round_trip_share
FROM trips
GROUP BY start_station_name
