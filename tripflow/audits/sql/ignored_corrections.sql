SELECT s.load_month, s.ride_id, s.started_at, count(*) AS stored_rows,
    concat_ws(',',
        if(bool_and(s.rideable_type IS DISTINCT FROM t.rideable_type), 'rideable_type', NULL),
        if(bool_and(s.started_at IS DISTINCT FROM t.started_at), 'started_at', NULL),
        if(bool_and(s.ended_at IS DISTINCT FROM t.ended_at), 'ended_at', NULL),
        if(bool_and(s.start_station_name IS DISTINCT FROM t.start_station_name), 'start_station_name', NULL),
        if(bool_and(s.start_station_id IS DISTINCT FROM t.start_station_id), 'start_station_id', NULL),
        if(bool_and(s.end_station_name IS DISTINCT FROM t.end_station_name), 'end_station_name', NULL),
        if(bool_and(s.end_station_id IS DISTINCT FROM t.end_station_id), 'end_station_id', NULL),
        if(bool_and(s.start_lat IS DISTINCT FROM t.start_lat), 'start_lat', NULL),
        if(bool_and(s.start_lng IS DISTINCT FROM t.start_lng), 'start_lng', NULL),
        if(bool_and(s.end_lat IS DISTINCT FROM t.end_lat), 'end_lat', NULL),
        if(bool_and(s.end_lng IS DISTINCT FROM t.end_lng), 'end_lng', NULL),
        if(bool_and(s.member_casual IS DISTINCT FROM t.member_casual), 'member_casual', NULL)
    ) AS changed_columns
FROM (SELECT *, row_number() OVER () AS correction FROM (SELECT DISTINCT * FROM staged_trips)) s
JOIN trips t ON t.ride_id = s.ride_id
GROUP BY s.correction, s.load_month, s.ride_id, s.started_at
HAVING bool_and(
    s.rideable_type IS DISTINCT FROM t.rideable_type
    OR s.started_at IS DISTINCT FROM t.started_at
    OR s.ended_at IS DISTINCT FROM t.ended_at
    OR s.start_station_name IS DISTINCT FROM t.start_station_name
    OR s.start_station_id IS DISTINCT FROM t.start_station_id
    OR s.end_station_name IS DISTINCT FROM t.end_station_name
    OR s.end_station_id IS DISTINCT FROM t.end_station_id
    OR s.start_lat IS DISTINCT FROM t.start_lat
    OR s.start_lng IS DISTINCT FROM t.start_lng
    OR s.end_lat IS DISTINCT FROM t.end_lat
    OR s.end_lng IS DISTINCT FROM t.end_lng
    OR s.member_casual IS DISTINCT FROM t.member_casual
)
