SELECT * EXCLUDE (newest), (receita * rate_in_force)::DECIMAL(34, 6) AS tax_in_force,
       (receita * newest)::DECIMAL(34, 6) AS tax_newest,
       (receita * (newest - rate_in_force))::DECIMAL(34, 6) AS difference
FROM (
    SELECT tipo, competencia, count(*) AS invoices, sum(valor)::DECIMAL(24, 2) AS receita,
           (
               SELECT c.valor
               FROM cadastro c
               WHERE tabela = 'parametro' AND codigo = 'taxa_imposto_faturamento'
                 AND vigencia_inicio <= competencia
               ORDER BY vigencia_inicio DESC, c.id DESC
               LIMIT 1
           ) AS rate_in_force,
           ${revenue_tax} AS newest
    FROM lancamento
    WHERE tipo IN ('FRETE', 'ARMAZENAGEM')
    GROUP BY tipo, competencia
)
