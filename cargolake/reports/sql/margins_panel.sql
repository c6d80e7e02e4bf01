WITH described AS (
    SELECT f.*, town.uf, mode.codigo AS mode_code, tipo_veiculo,
           if(ano = -1, 'inválida', printf('%04d-%02d', ano, sk_competencia // 100 % 100))
               AS ano_mes,
           NOT fl_frete_simbolico AND NOT fl_dev_reentrega AS billed
    FROM ${ft_mc_operacao} f
    LEFT JOIN ${dim_veiculo} USING (sk_veiculo)
    LEFT JOIN cadastro town ON town.tabela = 'municipio' AND town.id = sk_geografia
    LEFT JOIN cadastro mode ON mode.tabela = 'modalidade' AND mode.id = sk_modalidade
)
SELECT selection,
       CASE 0
           WHEN grouping(sk_cliente) THEN 'client'
           WHEN grouping(sk_modalidade) THEN 'mode'
           WHEN grouping(sk_veiculo) THEN 'vehicle'
           WHEN grouping(uf) THEN 'state'
           WHEN grouping(ano_mes) THEN 'month'
           ELSE 'total'
       END AS axis,
       sk_tipo_operacao, sk_cliente, sk_modalidade, sk_veiculo, uf, ano_mes, count(*) AS operations,
       sum(o.receita)::DECIMAL(24, 2) AS receita, sum(imposto_faturamento) AS imposto_faturamento,
       sum(icms)::DECIMAL(25, 2) AS icms, sum(custo_variavel) AS custo_variavel, sum(o.mc) AS mc,
       sum(o.mc)::DOUBLE / nullif(sum(o.receita), 0)::DOUBLE AS mc_pct,
       sum(peso_kg)::DECIMAL(22, 3) AS peso_kg, sum(valor_nf)::DECIMAL(26, 2) AS valor_nf,
       count(*) FILTER (billed) AS ticket_operations, avg(o.receita) FILTER (billed) AS ticket
FROM (
    SELECT 'all' AS selection, * FROM described
    UNION ALL
    SELECT 'home', * FROM described WHERE uf = 'XA' AND sk_competencia BETWEEN 20250101 AND 20260831
    UNION ALL
    SELECT 'trucks', * FROM described WHERE mode_code = 'RODO_FRAC' AND tipo_veiculo = 'TRUCK'
) o
GROUP BY selection, sk_tipo_operacao,
         GROUPING SETS (sk_cliente, sk_modalidade, sk_veiculo, uf, ano_mes, ())
