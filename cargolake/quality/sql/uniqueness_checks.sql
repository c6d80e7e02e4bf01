SELECT *, row_count - distinct_keys AS excess_rows
FROM (
    SELECT 'organizacao_sigla' AS check_name, count(*) AS row_count,
           count(DISTINCT row(sigla)) AS distinct_keys
    FROM organizacao
    UNION ALL
    SELECT 'organizacao_cnpj', count(*), count(DISTINCT row(cnpj)) FROM organizacao
    UNION ALL
    SELECT 'item_code', count(*), count(DISTINCT row(organizacao_id, cod_item)) FROM item
    UNION ALL
    SELECT 'delivery_address', count(*), count(DISTINCT row(cnpj_local, logradouro, numero))
    FROM endereco
    WHERE tipo = 'ENTREGA'
    UNION ALL
    SELECT 'order_line', count(*), count(DISTINCT row(ss, item_id, quantidade)) FROM pedido_item
    UNION ALL
    SELECT 'order_phase', count(*), count(DISTINCT row(ss, fase_id)) FROM pedido_fase
    UNION ALL
    SELECT 'snapshot_key', count(*), count(DISTINCT row(dt_foto, item_id, galpao_id))
    FROM estoque_snapshot
    UNION ALL
    SELECT 'storage_invoice', count(*), count(DISTINCT row(organizacao_id, competencia))
    FROM lancamento
    WHERE tipo = 'ARMAZENAGEM'
    UNION ALL
    SELECT 'freight_invoice', count(*), count(DISTINCT row(ss, valor, dt_lancamento))
    FROM lancamento
    WHERE tipo = 'FRETE'
)
