SELECT ano, uf, sk_modalidade, transportador, count(*) AS invoices, count(DISTINCT ss) AS fretes,
       coalesce(sum(valor_frete_icms), 0)::DECIMAL(24, 2) AS receita,
       coalesce(sum(peso_faturado), 0)::DECIMAL(22, 3) AS peso_kg,
       coalesce(sum(f.valor_material) FILTER (turn = 1), 0)::DECIMAL(24, 2) AS valor_material,
       coalesce(sum(f.quantidade_material) FILTER (turn = 1), 0)::BIGINT AS quantidade_material
FROM (SELECT *, row_number() OVER (PARTITION BY ano, ss) AS turn FROM ${ft_frete}) f
LEFT JOIN ${dim_geografia} USING (sk_geografia)
GROUP BY ano, uf, sk_modalidade, transportador
