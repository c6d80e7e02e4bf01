SELECT l.id, strftime(dt_lancamento, '%Y%m%d')::INT AS sk_data_faturamento,
       strftime(competencia, '%Y%m%d')::INT AS sk_competencia, l.organizacao_id AS sk_cliente,
       municipio_id AS sk_geografia, modalidade_id AS sk_modalidade, transportador, sk_veiculo,
       nullif(len([low FOR low IN [0, 30, 100, 300, 1000] IF low <= peso_faturado]), 0)::INT
           AS sk_faixa_peso,
       (
           SELECT min(goal.id)
           FROM cadastro town
           JOIN cadastro region ON region.tabela = 'regiao' AND region.id = town.regiao_id
           JOIN cadastro goal ON goal.tabela = 'meta_frete' AND goal.regiao_id = region.id
           WHERE town.tabela = 'municipio' AND town.id = o.municipio_id
             AND goal.codigo = o.tipo_destino
       ) AS sk_meta_frete,
       tipo_destino, l.ss, valor_frete, valor AS valor_frete_icms, valor - valor_frete AS icms,
       peso_faturado, valor_orcamento AS valor_material,
       (SELECT sum(quantidade)::BIGINT FROM pedido_item i WHERE i.ss = l.ss) AS quantidade_material,
       valor <= 0.05 AS fl_frete_simbolico, fl_dev_reentrega, year(competencia)::INT AS ano
FROM lancamento l
JOIN ${described_orders} o ON o.ss = l.ss
WHERE tipo = 'FRETE'
