WITH orders AS (SELECT *, year(dt_solicitacao)::INT AS ano FROM ${tracked_orders})
SELECT transportador, ano, count(*) AS pedidos, count(arrival) AS delivered,
       count(*) FILTER (arrival <= promise) AS on_time, count(*) FILTER (arrival > promise) AS late,
       avg(arrival - promise) FILTER (arrival > promise) AS avg_days_late,
       count(*) FILTER (list_contains(incidents, 'OCORRENCIA')) AS with_incident,
       count(*) FILTER (list_contains(incidents, 'REENTREGA')) AS redelivered,
       count(*) FILTER (list_contains(incidents, 'DEVOLUCAO')) AS returned,
       sum(goods)::DECIMAL(24, 2) AS goods_value,
       (
           SELECT motivo_atraso_id
           FROM orders peer
           WHERE peer.transportador IS NOT DISTINCT FROM o.transportador AND peer.ano = o.ano
             AND peer.arrival > peer.promise AND motivo_atraso_id IS NOT NULL
           GROUP BY motivo_atraso_id
           ORDER BY count(*) DESC, motivo_atraso_id
           LIMIT 1
       ) AS top_reason_id
FROM orders o
GROUP BY transportador, ano
