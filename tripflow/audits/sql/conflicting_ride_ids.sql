SELECT ride_id, sum(copies)::BIGINT AS stored_rows, count(*) AS versions,
    concat_ws(',',
        if(count(DISTINCT [rideable_type]) > 1, 'rideable_type', NULL),
        if(count(DISTINCT [started_at]) > 1, 'started_at', NULL),
        if(count(DISTINCT [ended_at]) > 1, 'ended_at', NULL),
        if(count(DISTINCT [start_station_name]) > 1, 'start_station_name', NULL),
        if(count(DISTINCT [start_station_id]) > 1, 'start_station_id', NULL),
        if(count(DISTINCT [end_station_name]) > 1, 'end_station_name', NULL),
        if(count(DISTINCT [end_station_id]) > 1, 'end_station_id', NULL),
        if(count(DISTINCT [start_lat]) > 1, 'start_lat', NULL),
        if(count(DISTINCT [start_lng]) > 1, 'start_lng', NULL),
        if(count(DISTINCT [end_lat]) > 1, 'end_lat', NULL),
        if(count(DISTINCT [end_lng]) > 1, 'end_lng', NULL),
        if(count(DISTINCT [member_casual]) > 1, 'member_casual', NULL)
    ) AS differing_columns
FROM (SELECT *, count(*) AS copies FROM trips WHERE ride_id IS NOT NULL GROUP BY ALL)
GROUP BY ride_id
HAVING versions > 1
