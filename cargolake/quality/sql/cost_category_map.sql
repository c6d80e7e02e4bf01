SELECT categoria, count(*) AS postings, sum(valor)::DECIMAL(24, 2) AS total
FROM lancamento
WHERE tipo = 'CUSTO'
GROUP BY categoria
