WITH runs AS (
    SELECT run_id, run_date,
        strftime(date_trunc('month', run_date) - to_months(if(day(run_date) >= 15, 1, 2)), '%Y-%m') AS load_month,
        replace(load_month, '-', '') AS file_prefix
    FROM load_runs
)
SELECT runs.*, count(file_name) AS archives, coalesce(sum(octet_length(content)), 0)::BIGINT AS archive_bytes,
    count(file_name) = 0 AS missing
FROM runs
LEFT JOIN trip_archives ON starts_with(file_name, file_prefix) AND ends_with(file_name, '.zip')
GROUP BY ALL
