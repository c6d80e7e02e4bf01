SELECT sk_cliente, bucket, sum(entries)::BIGINT AS lots, count(held) AS items_in_stock,
       coalesce(sum(held), 0)::BIGINT AS units,
       coalesce(sum(worth) FILTER (held > 0), 0)::DECIMAL(30, 2) AS stock_value
FROM (
    SELECT sk_cliente, sk_item,
           CASE
               WHEN dias_para_vencer IS NULL THEN 'UNKNOWN'
               WHEN dias_para_vencer > 90 THEN 'LATER'
               WHEN dias_para_vencer > 30 THEN 'D31_90'
               WHEN dias_para_vencer >= 0 THEN 'D0_30'
               ELSE 'EXPIRED'
           END AS bucket,
           count(*) AS entries, max(saldo_ultima_foto) FILTER (saldo_ultima_foto > 0) AS held,
           max(valor_em_estoque) AS worth
    FROM ${ft_validade}
    GROUP BY sk_cliente, sk_item, bucket
)
GROUP BY sk_cliente, bucket
