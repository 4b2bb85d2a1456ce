WITH RECURSIVE pairs AS (
    SELECT * FROM (
        SELECT start_station_id AS id, start_station_name AS name FROM trips
        UNION
        SELECT end_station_id, end_station_name FROM trips
    ) WHERE id <> '' AND name <> ''
), reaches (id, other) AS (
    SELECT id, id FROM pairs
    UNION
    SELECT r.id, b.id FROM reaches r JOIN pairs a ON a.id = r.other JOIN pairs b ON b.name = a.name
)
SELECT r.id AS station_id, min(other) AS group_id, count(DISTINCT other) AS group_ids,
    count(DISTINCT name) AS group_names
FROM reaches r JOIN pairs p ON p.id = r.other
GROUP BY r.id
