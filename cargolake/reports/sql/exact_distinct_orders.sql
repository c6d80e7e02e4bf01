-- The true figures that the sketched report estimates.
SELECT year(dt_solicitacao) AS ano, month(dt_solicitacao) AS mes, count(*) AS line_count,
       count(DISTINCT ss) AS orders, count(DISTINCT item_id) AS items,
       count(DISTINCT organizacao_id) AS clients
FROM pedido_item
JOIN pedido USING (ss)
GROUP BY ROLLUP (ano, mes)
HAVING count(*) > 0
