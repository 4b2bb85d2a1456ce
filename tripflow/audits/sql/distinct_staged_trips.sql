SELECT *, count(*) AS copies FROM staged_trips GROUP BY ALL
