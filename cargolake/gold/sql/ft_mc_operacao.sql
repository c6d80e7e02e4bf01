SELECT id,
       if(undated, -1, strftime(competencia, '%Y%m%d')::INT) AS sk_competencia,
       if(undated, -1, strftime(dt_lancamento, '%Y%m%d')::INT) AS sk_data_faturamento,
       organizacao_id AS sk_cliente, if(tipo = 'ARMAZENAGEM', 2, 1) AS sk_tipo_operacao,
       modalidade_id AS sk_modalidade, municipio_id AS sk_geografia,
       if(tipo = 'FRETE', sk_veiculo, NULL) AS sk_veiculo, known_order AS ss,
       earned::DECIMAL(14, 2) AS receita,
       tax::DECIMAL(28, 7) AS imposto_faturamento,
       state_tax::DECIMAL(15, 2) AS icms,
       (tax + state_tax)::DECIMAL(28, 7) AS impostos_totais,
       spent::DECIMAL(28, 7) AS custo_variavel,
       (tax + state_tax + spent)::DECIMAL(28, 7) AS custos_impostos,
       (earned - tax - state_tax - spent)::DECIMAL(28, 7) AS mc,
       if(tipo = 'FRETE', peso_faturado, NULL) AS peso_kg,
       CASE tipo WHEN 'FRETE' THEN valor_orcamento WHEN 'ARMAZENAGEM' THEN valor_material_medio END
           AS valor_nf,
       tipo = 'FRETE' AND valor <= 0.05 AS fl_frete_simbolico,
       tipo = 'CUSTO' AS fl_dev_reentrega,
       if(undated, -1, year(competencia))::INT AS ano
FROM (
    SELECT l.*, o.ss AS known_order, modalidade_id, municipio_id, sk_veiculo, valor_orcamento,
           tipo = 'CUSTO' AND year(competencia) NOT BETWEEN 2019 AND 2027 AS undated,
           if(tipo = 'CUSTO', 0, valor) AS earned,
           if(tipo = 'CUSTO', 0, valor::DECIMAL(20, 2) * ${revenue_tax}) AS tax,
           if(tipo = 'FRETE', valor - valor_frete, 0) AS state_tax,
           CASE tipo
               WHEN 'FRETE' THEN coalesce(haulage, 0)
               WHEN 'CUSTO' THEN valor
               ELSE m3_medio::DECIMAL(20, 3) * ${space_cost}
           END AS spent
    FROM lancamento l
    LEFT JOIN ${described_orders} o ON o.ss = if(l.tipo = 'ARMAZENAGEM', NULL, l.ss)
    LEFT JOIN (
        SELECT ss, sum(valor)::DECIMAL(28, 7) AS haulage
        FROM lancamento
        WHERE tipo = 'CUSTO' AND categoria = 'CUSTO_FRETE'
        GROUP BY ss
    ) h ON h.ss = o.ss
)
WHERE tipo = 'ARMAZENAGEM'
   OR known_order IS NOT NULL AND (tipo = 'FRETE' OR tipo = 'CUSTO' AND categoria = 'DEV_REENTREGA')
