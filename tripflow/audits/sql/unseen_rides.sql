SELECT * FROM staged_trips s WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.ride_id = s.ride_id)
