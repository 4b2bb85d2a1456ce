WITH frequencies (load_month, column_name, is_null, text_length, n) AS (
    SELECT load_month, 'ride_id', ride_id IS NULL, length(ride_id), count(*)
    FROM staged_trips GROUP BY load_month, ride_id
    UNION ALL
    SELECT load_month, 'rideable_type', rideable_type IS NULL, length(rideable_type), count(*)
    FROM staged_trips GROUP BY load_month, rideable_type
    UNION ALL
    SELECT load_month, 'started_at', started_at IS NULL, NULL, count(*)
    FROM staged_trips GROUP BY load_month, started_at
    UNION ALL
    SELECT load_month, 'ended_at', ended_at IS NULL, NULL, count(*)
    FROM staged_trips GROUP BY load_month, ended_at
    UNION ALL
    SELECT load_month, 'start_station_name', start_station_name IS NULL, length(start_station_name), count(*)
    FROM staged_trips GROUP BY load_month, start_station_name
    UNION ALL
    SELECT load_month, 'start_station_id', start_station_id IS NULL, length(start_station_id), count(*)
    FROM staged_trips GROUP BY load_month, start_station_id
    UNION ALL
    SELECT load_month, 'end_station_name', end_station_name IS NULL, length(end_station_name), count(*)
    FROM staged_trips GROUP BY load_month, end_station_name
    UNION ALL
    SELECT load_month, 'end_station_id', end_station_id IS NULL, length(end_station_id), count(*)
    FROM staged_trips GROUP BY load_month, end_station_id
    UNION ALL
    SELECT load_month, 'start_lat', start_lat IS NULL, NULL, count(*)
    FROM staged_trips GROUP BY load_month, start_lat
    UNION ALL
    SELECT load_month, 'start_lng', start_lng IS NULL, NULL, count(*)
    FROM staged_trips GROUP BY load_month, start_lng
    UNION ALL
    SELECT load_month, 'end_lat', end_lat IS NULL, NULL, count(*)
    FROM staged_trips GROUP BY load_month, end_lat
    UNION ALL
    SELECT load_month, 'end_lng', end_lng IS NULL, NULL, count(*)
    FROM staged_trips GROUP BY load_month, end_lng
    UNION ALL
    SELECT load_month, 'member_casual', member_casual IS NULL, length(member_casual), count(*)
    FROM staged_trips GROUP BY load_month, member_casual
)
SELECT load_month, column_name, sum(n)::BIGINT AS staged_rows, sum(if(is_null, n, 0))::BIGINT AS null_rows,
    count(*) FILTER (NOT is_null) AS distinct_values, max(if(is_null, 0, n)) AS top_count,
    max(text_length)::INTEGER AS max_length
FROM frequencies
GROUP BY ALL
