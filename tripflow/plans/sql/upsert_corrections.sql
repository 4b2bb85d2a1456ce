SELECT * FROM trips t WHERE NOT EXISTS (SELECT 1 FROM staged_trips s WHERE s.ride_id = t.ride_id)
UNION ALL
SELECT DISTINCT * EXCLUDE (load_month)
FROM staged_trips s
WHERE load_month = (SELECT max(load_month) FROM staged_trips other WHERE other.ride_id = s.ride_id)
