SELECT CASE 0
           WHEN grouping(sk_cliente) THEN 'client'
           WHEN grouping(sk_modalidade) THEN 'mode'
           WHEN grouping(sk_veiculo) THEN 'vehicle'
           WHEN grouping(uf) THEN 'state'
           WHEN grouping(ano_mes) THEN 'month'
           ELSE 'total'
       END AS axis,
       sk_tipo_operacao, sk_cliente, sk_modalidade, sk_veiculo, uf, ano_mes, count(*) AS operations,
       sum(o.receita)::DECIMAL(24, 2) AS receita, sum(impostos_totais) AS impostos_totais,
       sum(custo_variavel) AS custo_variavel, sum(o.mc) AS mc,
       sum(o.mc)::DOUBLE / nullif(sum(o.receita), 0)::DOUBLE AS mc_pct
FROM (
    SELECT f.*, town.uf,
           if(ano = -1, 'inválida', printf('%04d-%02d', ano, sk_competencia // 100 % 100))
               AS ano_mes
    FROM ${ft_mc_operacao} f
    LEFT JOIN cadastro town ON town.tabela = 'municipio' AND town.id = sk_geografia
) o
GROUP BY sk_tipo_operacao, GROUPING SETS (sk_cliente, sk_modalidade, sk_veiculo, uf, ano_mes, ())
