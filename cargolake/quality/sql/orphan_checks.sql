SELECT 'item.organizacao_id' AS check_name, count(*) AS violations
FROM item ANTI JOIN organizacao o ON o.id = organizacao_id
UNION ALL
SELECT 'pedido.organizacao_id', count(*)
FROM pedido ANTI JOIN organizacao o ON o.id = organizacao_id
UNION ALL
SELECT 'endereco.municipio_id', count(*)
FROM endereco ANTI JOIN cadastro c ON c.id = municipio_id AND c.tabela = 'municipio'
UNION ALL
SELECT 'pedido.endereco_entrega_id', count(endereco_entrega_id)
FROM pedido ANTI JOIN endereco a ON a.id = endereco_entrega_id
UNION ALL
SELECT 'pedido_item.ss', count(*) FROM pedido_item ANTI JOIN pedido USING (ss)
UNION ALL
SELECT 'pedido_fase.ss', count(*) FROM pedido_fase ANTI JOIN pedido USING (ss)
UNION ALL
SELECT 'entrega.ss', count(*) FROM entrega ANTI JOIN pedido USING (ss)
UNION ALL
SELECT 'movimento_estoque.ss', count(ss) FROM movimento_estoque ANTI JOIN pedido USING (ss)
UNION ALL
SELECT 'lancamento.ss', count(ss) FROM lancamento ANTI JOIN pedido USING (ss)
UNION ALL
SELECT 'pedido_item.item_id', count(*) FROM pedido_item ANTI JOIN item i ON i.id = item_id
UNION ALL
SELECT 'movimento_estoque.item_id', count(*)
FROM movimento_estoque ANTI JOIN item i ON i.id = item_id
UNION ALL
SELECT 'estoque_snapshot.item_id', count(*) FROM estoque_snapshot ANTI JOIN item i ON i.id = item_id
UNION ALL
SELECT 'client_owned_warehouse', count(*)
FROM cadastro
WHERE tabela = 'galpao' AND organizacao_id IN (SELECT sk_cliente FROM ${dim_cliente})
