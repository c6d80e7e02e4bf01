SELECT regiao_comercial, count(*) AS invoices, sum(valor_frete_icms)::DECIMAL(24, 2) AS receita,
       receita::DOUBLE / 1e6 AS receita_mm
FROM ${ft_frete}
JOIN ${dim_geografia} USING (sk_geografia)
WHERE valor_frete_icms > 0.05
GROUP BY regiao_comercial
