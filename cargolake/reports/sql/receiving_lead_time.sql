SELECT galpao_id AS sk_galpao, strftime(dt_recebimento, '%Y-%m') AS ano_mes, count(*) AS line_count,
       count(DISTINCT ordem) AS receiving_orders, sum(quantidade)::BIGINT AS units,
       sum(quantidade * cm3::DOUBLE) / 1e6 AS m3, avg(receiving_days) AS avg_receiving_days,
       avg(release_days) AS avg_release_days
FROM ${received_lines}
GROUP BY sk_galpao, ano_mes
