SELECT sk_galpao, status, count(*) AS stock_takes, avg(dias_duracao) AS avg_days
FROM ${ft_inventario}
GROUP BY sk_galpao, status
