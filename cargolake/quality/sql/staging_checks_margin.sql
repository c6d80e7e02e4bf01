SELECT *, coalesce(observed BETWEEN lo AND hi, false) AS ok
FROM (
    SELECT check_name,
           if(revenue > 0, 1 - coalesce(${revenue_tax}, 0.0673) - deductions / revenue, NULL)
               AS observed,
           lo::DOUBLE AS lo, hi::DOUBLE AS hi
    FROM (
        SELECT 'margin_transport' AS check_name, sum(valor) FILTER (tipo = 'FRETE') AS revenue,
               coalesce(sum(CASE
                   WHEN tipo = 'FRETE' THEN valor - valor_frete
                   WHEN tipo = 'CUSTO' AND categoria IN ('CUSTO_FRETE', 'DEV_REENTREGA') THEN valor
               END), 0)::DOUBLE AS deductions,
               0.35 AS lo, 0.60 AS hi
        FROM lancamento
        UNION ALL
        SELECT 'margin_storage', (SELECT sum(valor) FROM lancamento WHERE tipo = 'ARMAZENAGEM'),
               coalesce(sum(m3_ocupado), 0)::DOUBLE * coalesce(${space_cost}, 25), 0, 0.15
        FROM estoque_snapshot
    )
)
