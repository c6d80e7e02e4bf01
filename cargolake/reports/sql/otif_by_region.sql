SELECT regiao_comercial, count(*) AS pedidos,
       ((2000 * count(*) FILTER (arrival <= promise) + count(arrival))
           // nullif(2 * count(arrival), 0) * 0.1)::DECIMAL(4, 1) AS otif
FROM ${tracked_orders}
JOIN ${dim_geografia} ON sk_geografia = municipio_id
GROUP BY regiao_comercial
