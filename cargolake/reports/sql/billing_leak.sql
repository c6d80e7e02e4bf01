SELECT sk_cliente, ano, count(*) AS invoices, count(*) - count(diferenca_cobranca) AS unpriced,
       count(*) FILTER (diferenca_cobranca < 0) AS underbilled,
       sum(valor_cobrado)::DECIMAL(24, 2) AS billed,
       coalesce(sum(diferenca_cobranca), 0) AS net_difference,
       -sum(least(diferenca_cobranca, 0)) AS leaked,
       first(sk_competencia ORDER BY diferenca_cobranca, sk_competencia)
           FILTER (diferenca_cobranca < 0) AS worst_competencia
FROM ${ft_armazenagem_cobranca}
GROUP BY sk_cliente, ano
