WITH monthly AS (
    SELECT member_casual AS rider, date_trunc('month', started_at::DATE) AS first_day, count(*) AS n
    FROM trips WHERE started_at IS NOT NULL GROUP BY ALL
)
SELECT m.rider AS CustomerType, strftime(m.first_day, '%Y-%m') AS month, m.n AS TripsCount,
    coalesce(p.n, 0) AS previous_month_trips, coalesce(y.n, 0) AS previous_year_trips,
    (m.n - p.n) / p.n AS month_growth, (m.n - y.n) / y.n AS year_growth,
    m.n / sum(m.n) OVER (PARTITION BY m.first_day) AS share
FROM monthly m
LEFT JOIN monthly p ON p.rider IS NOT DISTINCT FROM m.rider AND p.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.rider IS NOT DISTINCT FROM m.rider AND y.first_day = m.first_day - INTERVAL 12 MONTH
