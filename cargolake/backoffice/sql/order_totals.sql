SELECT ss, count(id) AS line_count, coalesce(sum(quantidade), 0)::BIGINT AS units,
       count(id) - count(valor_total) AS unpriced_lines,
       coalesce(sum(valor_total), 0)::DECIMAL(24, 2) AS valor,
       coalesce(sum(kg), 0)::DECIMAL(30, 3) AS peso_kg,
       coalesce(sum(line_cm3), 0)::DOUBLE / 1e6 AS m3
FROM pedido
LEFT JOIN ${weighed_lines} USING (ss)
GROUP BY ss
