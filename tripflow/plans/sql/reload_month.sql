WITH remaining AS (SELECT * FROM trips WHERE strftime(started_at, '%Y-%m') IS DISTINCT FROM '2021-03')
SELECT * FROM remaining
UNION ALL
SELECT DISTINCT * EXCLUDE (load_month)
FROM staged_trips s
WHERE strftime(started_at, '%Y-%m') = '2021-03' AND NOT EXISTS (SELECT 1 FROM remaining r WHERE r.ride_id = s.ride_id)
