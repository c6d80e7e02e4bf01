SELECT DISTINCT dense_rank() OVER (ORDER BY fornecedor) AS sk_fornecedor, fornecedor
FROM agendamento
WHERE fornecedor IS NOT NULL
