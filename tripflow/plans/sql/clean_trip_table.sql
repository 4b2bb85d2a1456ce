WITH faults AS (
    SELECT *, CASE
        WHEN ride_id IS NULL THEN 'no_ride_id'
        WHEN started_at IS NULL OR ended_at IS NULL THEN 'missing_time'
        WHEN epoch_us(ended_at) - epoch_us(started_at) NOT BETWEEN 60000000 AND 86400000000 THEN 'bad_duration'
        WHEN NOT coalesce(abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND (start_lat <> 0 OR start_lng <> 0)
            AND abs(end_lat) <= 90 AND abs(end_lng) <= 180 AND (end_lat <> 0 OR end_lng <> 0), false) THEN 'bad_position'
    END AS reason
    FROM trips
), ids AS (
    SELECT * REPLACE (coalesce(reason, CASE WHEN row_number() OVER (
        PARTITION BY reason, ride_id
        ORDER BY rideable_type NULLS FIRST, started_at, ended_at, start_station_name NULLS FIRST,
            start_station_id NULLS FIRST, end_station_name NULLS FIRST, end_station_id NULLS FIRST,
            start_lat, start_lng, end_lat, end_lng, member_casual NULLS FIRST
    ) > 1 THEN 'repeated_id' END) AS reason)
    FROM faults
)
SELECT * REPLACE (coalesce(reason, CASE WHEN row_number() OVER (
    PARTITION BY reason, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name,
        end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
    ORDER BY ride_id
) > 1 THEN 'repeated_ride' END) AS reason)
FROM ids
