WITH tracking AS MATERIALIZED ${ft_tracking},
     freight AS MATERIALIZED ${ft_frete},
     margin AS MATERIALIZED ${ft_mc_operacao},
     lookups AS ${dim_small_lookups},
     days AS (SELECT sk_data FROM ${dim_data})
SELECT check_name, fact_rows, fact_rows - found AS unresolved,
       found / nullif(fact_rows, 0) AS observed, fact_rows > 0 AND found = fact_rows AS ok
FROM (
    SELECT 'ft_tracking.sk_cliente' AS check_name, count(*) AS fact_rows,
           count(*) FILTER (sk_cliente IN (SELECT sk_cliente FROM ${dim_cliente})) AS found
    FROM tracking
    UNION ALL
    SELECT 'ft_tracking.sk_item', count(*),
           count(*) FILTER (sk_item IN (SELECT sk_item FROM ${dim_item}))
    FROM tracking
    UNION ALL
    SELECT 'ft_tracking.sk_data_solicitacao', count(*),
           count(*) FILTER (sk_data_solicitacao IN (FROM days))
    FROM tracking
    UNION ALL
    SELECT 'ft_estoque_foto.sk_galpao', count(*),
           count(*) FILTER (sk_galpao IN (SELECT sk_galpao FROM ${dim_galpao}))
    FROM ${ft_estoque_foto}
    UNION ALL
    SELECT 'ft_frete.sk_faixa_peso', count(*), count(*) FILTER (
        sk_faixa_peso IN (SELECT sk FROM lookups WHERE dimension = 'dim_faixa_peso'))
    FROM freight
    UNION ALL
    SELECT 'ft_frete.sk_meta_frete', count(*), count(*) FILTER (
        sk_meta_frete IN (SELECT sk FROM lookups WHERE dimension = 'dim_meta_frete'))
    FROM freight
    UNION ALL
    SELECT 'ft_mc_operacao.sk_tipo_operacao', count(*), count(*) FILTER (
        sk_tipo_operacao IN (SELECT sk FROM lookups WHERE dimension = 'dim_tipo_operacao'))
    FROM margin
    UNION ALL
    SELECT 'ft_mc_operacao.sk_competencia', count(*),
           count(*) FILTER (sk_competencia IN (FROM days))
    FROM margin
)
