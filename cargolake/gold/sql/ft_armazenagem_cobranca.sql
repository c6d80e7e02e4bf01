SELECT id, strftime(competencia, '%Y%m%d')::INT AS sk_competencia, l.organizacao_id AS sk_cliente,
       2 AS sk_tipo_operacao, m3_medio, valor_material_medio, valor_m3 AS tarifa_valor_m3,
       aliquota_ad_valorem AS tarifa_ad_valorem, valor_minimo_mensal AS tarifa_minimo,
       greatest(
           valor_minimo_mensal,
           m3_medio::DECIMAL(20, 3) * valor_m3
               + valor_material_medio::DECIMAL(20, 2) * aliquota_ad_valorem
       )::DECIMAL(28, 7) AS valor_calculado_tarifa,
       valor AS valor_cobrado,
       (valor - valor_calculado_tarifa)::DECIMAL(28, 7) AS diferenca_cobranca,
       (m3_medio::DECIMAL(20, 3) * ${space_cost})::DECIMAL(28, 7) AS custo_galpao,
       competencia >= DATE '2024-08-01' AS fl_politica_aging, year(competencia)::INT AS ano
FROM (FROM lancamento WHERE tipo = 'ARMAZENAGEM') l
LEFT JOIN ${storage_tariffs} t
    ON t.organizacao_id = l.organizacao_id AND t.vigencia_inicio <= l.competencia
QUALIFY row_number() OVER (PARTITION BY id ORDER BY vigencia_inicio DESC) = 1
