SELECT load_month, strftime(started_at, '%Y-%m') AS start_month, count(*) AS staged_rows,
    count(DISTINCT started_at::DATE) AS start_days,
    if(regexp_full_match(load_month, '[0-9]{4}-[0-9]{2}') AND load_month >= '0001',
        date_diff('month', min(started_at::DATE), try_cast(load_month || '-01' AS DATE)), NULL)::INTEGER AS months_late,
    count(*) / sum(count(*)) OVER (PARTITION BY load_month) AS share
FROM staged_trips
GROUP BY load_month, start_month
