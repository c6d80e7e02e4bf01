SELECT table_name, row_count, row_count = 0 AS is_empty, earliest::DATE AS first_day,
       latest::DATE AS last_day
FROM (
    SELECT 'pedido', count(*), min(dt_solicitacao), max(dt_solicitacao) FROM pedido
    UNION ALL SELECT 'cadastro', count(*), NULL, NULL FROM cadastro
    UNION ALL SELECT 'endereco', count(*), NULL, NULL FROM endereco
    UNION ALL SELECT 'item', count(*), NULL, NULL FROM item
    UNION ALL SELECT 'pedido_item', count(*), NULL, NULL FROM pedido_item
    UNION ALL SELECT 'organizacao', count(*), min(dt_inicio_contrato), max(dt_inicio_contrato)
              FROM organizacao
    UNION ALL SELECT 'pedido_fase', count(*), min(dt_entrada), max(dt_entrada) FROM pedido_fase
    UNION ALL SELECT 'entrega', count(*), min(dt_entrega), max(dt_entrega) FROM entrega
    UNION ALL SELECT 'agendamento', count(*), min(dt_cadastro), max(dt_cadastro) FROM agendamento
    UNION ALL SELECT 'movimento_estoque', count(*), min(dt_movimento), max(dt_movimento)
              FROM movimento_estoque
    UNION ALL SELECT 'estoque_snapshot', count(*), min(dt_foto), max(dt_foto) FROM estoque_snapshot
    UNION ALL SELECT 'lancamento', count(*), min(competencia), max(competencia) FROM lancamento
) census (table_name, row_count, earliest, latest)
