WITH wanted AS (SELECT ss, item_id, sum(quantidade) AS ordered FROM pedido_item GROUP BY ALL),
     issued AS (
         SELECT ss, item_id, -sum(quantidade) AS units
         FROM movimento_estoque WHERE tipo = 'SAIDA' GROUP BY ALL
     ),
     filled AS (
         SELECT ss, sum(ordered) AS ordered, sum(greatest(ordered - coalesce(units, 0), 0)) AS short
         FROM wanted LEFT JOIN issued USING (ss, item_id) GROUP BY ss
     )
SELECT organizacao_id AS sk_cliente, year(prazo_inicial_cliente)::INT AS ano, count(*) AS delivered,
       count(*) FILTER (short = 0) AS in_full,
       count(*) FILTER (short = 0 AND dt_entrega::DATE <= prazo_inicial_cliente) AS on_time_in_full,
       sum(ordered)::BIGINT AS ordered_units, sum(short)::BIGINT AS short_units,
       if(ordered_units > 0, 1 - short_units / ordered_units, NULL) AS fill_rate
FROM filled JOIN pedido USING (ss) JOIN entrega USING (ss)
WHERE year(dt_entrega) BETWEEN 2019 AND 2027 AND year(prazo_inicial_cliente) BETWEEN 2019 AND 2027
  AND organizacao_id IN (SELECT id FROM organizacao WHERE list_count(tarifas_armazenagem) > 0)
GROUP BY sk_cliente, ano
