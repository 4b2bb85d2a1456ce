WITH classed AS (
    SELECT load_month, ride_id, copies,
        CASE
            WHEN EXISTS (SELECT 1 FROM trips t WHERE t.ride_id = s.ride_id) THEN 'loaded'
            WHEN EXISTS (SELECT 1 FROM staged_trips e WHERE e.ride_id = s.ride_id AND e.load_month < s.load_month)
                THEN 'earlier'
            ELSE 'new'
        END AS fate
    FROM (SELECT *, count(*) AS copies FROM staged_trips GROUP BY ALL) s
), months AS (
    SELECT load_month, sum(copies)::BIGINT AS staged_rows, sum(copies - 1)::BIGINT AS repeated_rows,
        count(*) FILTER (fate = 'loaded') AS already_loaded,
        count(*) FILTER (fate = 'earlier') AS in_earlier_month,
        count(*) FILTER (fate = 'new') AS inserted,
        count(*) FILTER (ride_id IS NULL) AS inserted_without_id
    FROM classed
    GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM trips) + sum(inserted) OVER (ORDER BY load_month))::BIGINT AS table_rows FROM months
