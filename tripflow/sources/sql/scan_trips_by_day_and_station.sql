SELECT *
FROM trips
WHERE started_at >= TIMESTAMPTZ '2020-07-01 06:00:00+00' AND started_at < TIMESTAMPTZ '2020-10-01 18:00:00+00'
    AND start_station_id IN ('HB001', '007')
