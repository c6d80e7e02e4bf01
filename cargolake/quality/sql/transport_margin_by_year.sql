-- The quotient is rounded in whole numbers, since division would go through floats.
SELECT ano, receita, icms, custo,
       (sign(kept) * sign(base) * ((2000 * abs(kept) + abs(base)) // (2 * abs(base)))::BIGINT
           * 0.001)::DECIMAL(24, 3) AS mc_pct
FROM (
    SELECT *, ((receita * 0.9327 - icms - custo) * 1000000)::HUGEINT AS kept,
           nullif(receita * 1000000, 0)::HUGEINT AS base
    FROM (
        SELECT year(competencia)::INT AS ano, sum(valor)::DECIMAL(24, 2) AS receita,
               sum(valor - valor_frete)::DECIMAL(24, 2) AS icms
        FROM lancamento
        WHERE tipo = 'FRETE'
        GROUP BY ano
    )
    JOIN (
        SELECT year(competencia)::INT AS ano, sum(valor)::DECIMAL(24, 2) AS custo
        FROM lancamento
        WHERE tipo = 'CUSTO' AND categoria IN ('CUSTO_FRETE', 'DEV_REENTREGA')
        GROUP BY ano
    ) USING (ano)
)
WHERE ano BETWEEN 2020 AND 2026
