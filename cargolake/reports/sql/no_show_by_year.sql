SELECT year(dt_cadastro)::INT AS ano, count(*) AS appointments,
       count(*) FILTER (status = 'NO_SHOW') AS no_shows,
       100 * no_shows / appointments AS pct_no_show,
       count(*) FILTER (dt_chegada IS NULL AND dt_cancelamento IS NULL) AS derived_no_shows,
       count(*) FILTER (status IS DISTINCT FROM CASE
           WHEN dt_chegada IS NOT NULL THEN 'CONCLUIDO'
           WHEN dt_cancelamento IS NOT NULL THEN 'CANCELADO'
           ELSE 'NO_SHOW'
       END) AS status_mismatches
FROM agendamento
GROUP BY ano
