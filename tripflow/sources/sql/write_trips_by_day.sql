SELECT *, started_at::DATE AS trip_date FROM trips
