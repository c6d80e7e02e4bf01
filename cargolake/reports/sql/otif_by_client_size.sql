SELECT porte, size_order::INT AS size_order,
       100 * avg((arrival <= promise)::INT) FILTER (year(promise) = 2020) AS otif_2020,
       100 * avg((arrival <= promise)::INT) FILTER (year(promise) = 2026) AS otif_2026
FROM (
    SELECT unnest(['MICRO', 'PEQUENA', 'MEDIA', 'GRANDE', 'MEGA']) AS porte,
           unnest(range(1, 6)) AS size_order
)
LEFT JOIN ${dim_cliente} USING (porte)
LEFT JOIN ${tracked_orders} ON organizacao_id = sk_cliente
GROUP BY porte, size_order
