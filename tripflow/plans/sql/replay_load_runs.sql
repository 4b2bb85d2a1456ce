WITH runs AS (
    SELECT run_id, row_number() OVER (ORDER BY launched_at, run_id) AS turn,
        strftime(date_trunc('month', run_date) - to_months(if(day(run_date) >= 15, 1, 2)), '%Y-%m') AS load_month
    FROM load_runs
    WHERE launched_at IS NOT NULL
), offered AS (
    SELECT turn, ride_id, copies, min(turn) OVER (PARTITION BY ride_id) AS first_turn
    FROM runs JOIN (SELECT *, count(*) AS copies FROM staged_trips GROUP BY ALL) USING (load_month)
), counted AS (
    SELECT run_id, load_month, turn, coalesce(sum(copies), 0)::BIGINT AS staged_rows, count(copies) AS distinct_rows,
        count(copies) FILTER (ride_id IS NULL OR turn = first_turn) AS inserted_rows
    FROM runs LEFT JOIN offered USING (turn)
    GROUP BY ALL
)
SELECT * EXCLUDE (turn), (sum(inserted_rows) OVER (ORDER BY turn))::BIGINT AS table_rows FROM counted
