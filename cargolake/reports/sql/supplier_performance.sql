SELECT visits.*, coalesce(worth, 0)::DECIMAL(30, 2) AS value_received, avg_receiving_days,
       avg_release_days
FROM (
    SELECT fornecedor, count(*) AS appointments, count(*) FILTER (fl_no_show) AS no_shows,
           count(*) FILTER (fl_com_ocorrencia) AS with_incident,
           no_shows / appointments AS no_show_rate,
           avg(minutos_atraso) FILTER (fl_chegou) AS avg_minutes_late
    FROM ${ft_agendamento}
    LEFT JOIN ${dim_fornecedor} USING (sk_fornecedor)
    GROUP BY fornecedor
) visits
LEFT JOIN (
    SELECT fornecedor, sum(worth) AS worth, avg(receiving_days) AS avg_receiving_days,
           avg(release_days) AS avg_release_days
    FROM ${received_lines}
    GROUP BY fornecedor
) goods ON goods.fornecedor IS NOT DISTINCT FROM visits.fornecedor
