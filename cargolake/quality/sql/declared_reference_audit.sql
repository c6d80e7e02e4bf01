WITH galpao AS (FROM cadastro WHERE tabela = 'galpao'),
     fase AS (FROM cadastro WHERE tabela = 'fase'),
     modalidade AS (FROM cadastro WHERE tabela = 'modalidade'),
     motivo_atraso AS (FROM cadastro WHERE tabela = 'motivo_atraso'),
     regiao AS (FROM cadastro WHERE tabela = 'regiao'),
     municipio AS (FROM cadastro WHERE tabela = 'municipio'),
     meta_frete AS (FROM cadastro WHERE tabela = 'meta_frete'),
     uf AS (FROM cadastro WHERE tabela = 'uf'),
     sla_transporte AS (FROM cadastro WHERE tabela = 'sla_transporte'),
     transportador AS (FROM cadastro WHERE tabela = 'transportador'),
     tarifas_frete AS (SELECT unnest(tarifas_frete, recursive := true) FROM organizacao),
     minutas AS (SELECT unnest(minutas, recursive := true) FROM pedido),
     received AS (
         SELECT organizacao_id || ' ' || unnest(recebimentos).cod_item AS pair FROM agendamento
     ),
     moved AS (SELECT item_id || ' ' || lote AS pair FROM movimento_estoque)
SELECT check_name, checked, coalesce(list_count(missing), 0) AS violations,
       coalesce(list_unique(missing), 0)::BIGINT AS missing_keys
FROM (
    SELECT 'endereco.organizacao_id', count(organizacao_id), list(organizacao_id)
        FILTER ((organizacao_id IN (SELECT id FROM organizacao)) IS NOT TRUE)
    FROM endereco
    UNION ALL
    SELECT 'agendamento.organizacao_id', count(organizacao_id), list(organizacao_id)
        FILTER ((organizacao_id IN (SELECT id FROM organizacao)) IS NOT TRUE)
    FROM agendamento
    UNION ALL
    SELECT 'lancamento.organizacao_id', count(organizacao_id), list(organizacao_id)
        FILTER ((organizacao_id IN (SELECT id FROM organizacao)) IS NOT TRUE)
    FROM lancamento
    UNION ALL
    SELECT 'galpao.organizacao_id', count(organizacao_id), list(organizacao_id)
        FILTER ((organizacao_id IN (SELECT id FROM organizacao)) IS NOT TRUE)
    FROM galpao
    UNION ALL
    SELECT 'agendamento.galpao_id', count(galpao_id), list(galpao_id)
        FILTER ((galpao_id IN (SELECT id FROM galpao)) IS NOT TRUE)
    FROM agendamento
    UNION ALL
    SELECT 'movimento_estoque.galpao_id', count(galpao_id), list(galpao_id)
        FILTER ((galpao_id IN (SELECT id FROM galpao)) IS NOT TRUE)
    FROM movimento_estoque
    UNION ALL
    SELECT 'estoque_snapshot.galpao_id', count(galpao_id), list(galpao_id)
        FILTER ((galpao_id IN (SELECT id FROM galpao)) IS NOT TRUE)
    FROM estoque_snapshot
    UNION ALL
    SELECT 'pedido.fase_id', count(fase_id), list(fase_id)
        FILTER ((fase_id IN (SELECT id FROM fase)) IS NOT TRUE)
    FROM pedido
    UNION ALL
    SELECT 'pedido_fase.fase_id', count(fase_id), list(fase_id)
        FILTER ((fase_id IN (SELECT id FROM fase)) IS NOT TRUE)
    FROM pedido_fase
    UNION ALL
    SELECT 'pedido.modalidade_id', count(modalidade_id), list(modalidade_id)
        FILTER ((modalidade_id IN (SELECT id FROM modalidade)) IS NOT TRUE)
    FROM pedido
    UNION ALL
    SELECT 'entrega.motivo_atraso_id', count(motivo_atraso_id), list(motivo_atraso_id)
        FILTER ((motivo_atraso_id IN (SELECT id FROM motivo_atraso)) IS NOT TRUE)
    FROM entrega
    UNION ALL
    SELECT 'municipio.regiao_id', count(regiao_id), list(regiao_id)
        FILTER ((regiao_id IN (SELECT id FROM regiao)) IS NOT TRUE)
    FROM municipio
    UNION ALL
    SELECT 'meta_frete.regiao_id', count(regiao_id), list(regiao_id)
        FILTER ((regiao_id IN (SELECT id FROM regiao)) IS NOT TRUE)
    FROM meta_frete
    UNION ALL
    SELECT 'galpao.endereco_id', count(endereco_id), list(endereco_id)
        FILTER ((endereco_id IN (SELECT id FROM endereco)) IS NOT TRUE)
    FROM galpao
    UNION ALL
    SELECT 'movimento_estoque.agendamento_id', count(agendamento_id), list(agendamento_id)
        FILTER ((agendamento_id IN (SELECT id FROM agendamento)) IS NOT TRUE)
    FROM movimento_estoque
    UNION ALL
    SELECT 'municipio.uf', count(uf), list(uf)
        FILTER ((uf IN (SELECT codigo FROM uf)) IS NOT TRUE)
    FROM municipio
    UNION ALL
    SELECT 'sla_transporte.uf', count(uf), list(uf)
        FILTER ((uf IN (SELECT codigo FROM uf)) IS NOT TRUE)
    FROM sla_transporte
    UNION ALL
    SELECT 'tarifas_frete.uf', count(uf), list(uf)
        FILTER ((uf IN (SELECT codigo FROM uf)) IS NOT TRUE)
    FROM tarifas_frete
    UNION ALL
    SELECT 'sla_transporte.codigo', count(codigo), list(codigo)
        FILTER ((codigo IN (SELECT codigo FROM modalidade)) IS NOT TRUE)
    FROM sla_transporte
    UNION ALL
    SELECT 'tarifas_frete.modal', count(modal), list(modal)
        FILTER ((modal IN (SELECT codigo FROM modalidade)) IS NOT TRUE)
    FROM tarifas_frete
    UNION ALL
    SELECT 'minutas.transportador', count(transportador), list(transportador)
        FILTER ((transportador IN (SELECT codigo FROM transportador)) IS NOT TRUE)
    FROM minutas
    UNION ALL
    SELECT 'recebimentos.cod_item', count(pair), list(pair)
        FILTER ((pair IN (SELECT organizacao_id || ' ' || cod_item FROM item)) IS NOT TRUE)
    FROM received
    UNION ALL
    SELECT 'movimento_estoque.lote', count(pair), list(pair)
        FILTER ((pair IN (SELECT id || ' ' || unnest(lotes).codigo FROM item)) IS NOT TRUE)
    FROM moved
) checks(check_name, checked, missing)
