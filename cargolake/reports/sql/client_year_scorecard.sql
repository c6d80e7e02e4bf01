WITH client_years AS MATERIALIZED (
    SELECT sk_cliente, ano, coalesce(orders, 0) AS pedidos,
           coalesce(earned, 0)::DECIMAL(24, 2) AS receita, coalesce(kept, 0) AS mc
    FROM (SELECT sk_cliente, ano, count(DISTINCT ss) AS orders FROM ${ft_tracking} GROUP BY ALL)
    FULL JOIN (
        SELECT sk_cliente, ano, sum(receita) AS earned, sum(mc) AS kept
        FROM ${ft_mc_operacao}
        GROUP BY ALL
    ) USING (sk_cliente, ano)
    WHERE ano <> -1
)
SELECT c.*, rank() OVER (PARTITION BY c.ano ORDER BY c.receita DESC) AS revenue_rank,
       c.receita::DOUBLE / nullif(sum(c.receita) OVER (PARTITION BY c.ano), 0)::DOUBLE
           AS revenue_share,
       earlier.receita AS receita_prior_year
FROM client_years c
LEFT JOIN client_years earlier ON earlier.sk_cliente = c.sk_cliente AND earlier.ano = c.ano - 1
