SELECT sk_galpao, printf('%04d-%02d', ano, sk_data_saida // 100 % 100) AS ano_mes,
       count(*) AS issues, count(DISTINCT ss) AS pedidos, sum(quantidade)::BIGINT AS units,
       count(*) FILTER (fl_timeline_inconsistente) AS flagged_issues,
       avg(dias_manuseio) FILTER (NOT fl_timeline_inconsistente) AS avg_handling_days,
       avg(dias_retirada) FILTER (NOT fl_timeline_inconsistente) AS avg_pickup_days
FROM ${ft_saida}
GROUP BY sk_galpao, ano_mes
