SELECT l.id AS line_id, l.ss, item_id, 'SAIDA' AS tipo, -(l.quantidade::BIGINT) AS quantidade,
       min(dt_entrada) AS dt_movimento
FROM pedido_item l
JOIN pedido p ON p.ss = l.ss
JOIN pedido_fase passage ON passage.ss = l.ss
WHERE passage.fase_id IN (SELECT id FROM cadastro WHERE tabela = 'fase' AND codigo = 'ME')
  AND organizacao_id IN (SELECT id FROM organizacao WHERE list_count(tarifas_armazenagem) > 0)
GROUP BY l.id, l.ss, item_id, l.quantidade
