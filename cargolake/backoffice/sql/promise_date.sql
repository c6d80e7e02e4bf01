SELECT ss, handling_days, transport_days,
       requested + handling_days + transport_days + 2 AS standard_promise,
       prazo_inicial_cliente AS recorded_promise,
       (prazo_inicial_cliente - standard_promise)::INT AS days_difference
FROM (
    SELECT ss, dt_solicitacao::DATE AS requested,
           dias_pre_corte + if(dt_solicitacao::TIME >= TIME '13:00', 1, 0) AS handling_days,
           coalesce((
               SELECT trunc(valor)::INT
               FROM cadastro s
               WHERE s.tabela = 'sla_transporte' AND s.codigo = p.modal AND s.uf = p.uf
               ORDER BY s.id
               LIMIT 1
           ), 4) AS transport_days
    FROM ${classed_orders} p
    LEFT JOIN organizacao o ON o.id = p.organizacao_id
)
LEFT JOIN entrega USING (ss)
