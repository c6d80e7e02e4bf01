SELECT sk_meta_frete, sk_faixa_peso, descricao AS regiao_comercial, codigo AS tipo_destino,
       target_rs_kg, count(*) AS invoices, sum(valor_frete_icms)::DECIMAL(24, 2) AS receita,
       sum(peso_faturado)::DECIMAL(22, 3) AS peso_kg, receita::DOUBLE / peso_kg::DOUBLE AS rs_kg,
       rs_kg / nullif(target_rs_kg, 0)::DOUBLE AS vs_target
FROM ${ft_frete}
JOIN ${dim_small_lookups} ON dimension = 'dim_meta_frete' AND sk = sk_meta_frete
WHERE peso_faturado > 0 AND valor_frete_icms > 0.05
GROUP BY sk_meta_frete, sk_faixa_peso, descricao, codigo, target_rs_kg
