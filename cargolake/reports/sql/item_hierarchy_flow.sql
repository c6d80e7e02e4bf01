WITH counted AS (
    SELECT ano, sk_item, true AS moved, quantidade AS received FROM ${ft_recebimento}
    UNION ALL BY NAME
    SELECT ano, sk_item, true AS moved, quantidade AS issued FROM ${ft_saida}
    UNION ALL BY NAME
    SELECT ano, sk_item, false AS moved, qtde_saldo, valor_material, m3_ocupado
    FROM ${ft_estoque_foto}
    QUALIFY sk_data_foto = max(sk_data_foto) OVER (PARTITION BY ano)
)
SELECT ano,
       CASE 0
           WHEN grouping(marca) THEN 'marca'
           WHEN grouping(subgrupo) THEN 'subgrupo'
           WHEN grouping(grupo) THEN 'grupo'
           ELSE 'total'
       END AS level,
       grupo, subgrupo, marca, count(DISTINCT sk_item) AS item_count,
       count(DISTINCT sk_item) FILTER (unmoved) AS unmoved_items,
       coalesce(sum(received), 0)::BIGINT AS received_units,
       coalesce(sum(issued), 0)::BIGINT AS issued_units,
       coalesce(sum(qtde_saldo), 0)::BIGINT AS stock_units,
       coalesce(sum(valor_material), 0)::DECIMAL(24, 2) AS stock_value,
       coalesce(sum(m3_ocupado), 0)::DECIMAL(22, 4) AS m3
FROM (
    SELECT *, sum(qtde_saldo) OVER own > 0 AND NOT bool_or(moved) OVER own AS unmoved
    FROM counted WHERE ano IS NOT NULL WINDOW own AS (PARTITION BY ano, sk_item)
)
LEFT JOIN ${dim_item} USING (sk_item)
GROUP BY ano, ROLLUP (grupo, subgrupo, marca)
