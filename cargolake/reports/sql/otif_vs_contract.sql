SELECT sk_cliente, year(promise)::INT AS ano, count(*) AS delivered,
       count(*) FILTER (arrival <= promise) AS on_time, on_time / delivered AS otif,
       otif_contratual,
       if(otif_contratual BETWEEN 0 AND 1, otif - otif_contratual::DOUBLE, NULL) AS gap,
       gap < 0 AS fl_breach
FROM ${tracked_orders}
JOIN ${dim_cliente} ON sk_cliente = organizacao_id
WHERE arrival IS NOT NULL AND year(promise) BETWEEN 2019 AND 2027
GROUP BY sk_cliente, ano, otif_contratual
