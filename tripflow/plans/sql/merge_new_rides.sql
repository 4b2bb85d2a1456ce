SELECT * FROM trips
UNION ALL
SELECT DISTINCT * EXCLUDE (load_month)
FROM staged_trips s
WHERE load_month = '2021-06' AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.ride_id = s.ride_id)
