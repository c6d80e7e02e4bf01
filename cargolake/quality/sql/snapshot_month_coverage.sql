SELECT strftime(month_start, '%Y-%m') AS ano_mes, count(DISTINCT dt_foto) AS snapshot_dates,
       count(dt_foto) AS snapshot_rows, min(dt_foto) AS first_day, max(dt_foto) AS last_day,
       count(dt_foto) > 0 AS covered
FROM (
    SELECT unnest(
        generate_series(date_trunc('month', min(dt_foto)), max(dt_foto), INTERVAL 1 MONTH)
    ) AS month_start
    FROM estoque_snapshot
)
LEFT JOIN estoque_snapshot ON date_trunc('month', dt_foto) = month_start
GROUP BY month_start
