SELECT * FROM trips
UNION ALL
SELECT * EXCLUDE (load_month)
FROM (SELECT DISTINCT * FROM staged_trips WHERE load_month IN ('2021-05', '2021-06')) s
WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.ride_id = s.ride_id)
    AND NOT EXISTS (
        SELECT 1 FROM staged_trips may
        WHERE may.ride_id = s.ride_id AND may.load_month = '2021-05' AND s.load_month = '2021-06'
    )
