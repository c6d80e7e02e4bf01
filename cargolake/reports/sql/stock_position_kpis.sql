SELECT organizacao_id AS sk_cliente, dt_foto, sum(qtde_saldo)::BIGINT AS units,
       sum(valor_material)::DECIMAL(24, 2) AS stock_value,
       sum(valor_danificado)::DECIMAL(24, 2) AS damaged_value,
       sum(m3_ocupado)::DECIMAL(22, 4) AS m3,
       (sum(m3_ocupado) * ${space_cost})::DOUBLE AS storage_cost,
       (sum(sum(m3_ocupado)) OVER (PARTITION BY organizacao_id, year(dt_foto) ORDER BY dt_foto)
           * ${space_cost})::DOUBLE AS storage_cost_ytd,
       avg(dias_sem_movimento) AS avg_idle_days, count(DISTINCT item_id) AS item_count,
       count(DISTINCT item_id) FILTER (valor_danificado > 0) AS damaged_items,
       count(DISTINCT item_id) FILTER (valor_unitario IS NOT NULL) / item_count AS price_coverage
FROM estoque_snapshot
JOIN item ON item.id = item_id
GROUP BY organizacao_id, dt_foto
