SELECT organizacao_id AS sk_cliente,
       CASE
           WHEN dias_sem_movimento IS NULL THEN 'UNKNOWN'
           ELSE ['M0_3', 'M3_6', 'M6_9', 'M9_12', 'M12_PLUS'][
               1 + least(greatest(dias_sem_movimento, 0) // 90, 4)]
       END AS idle_band,
       count(*) AS positions, sum(qtde_saldo)::BIGINT AS units,
       sum(m3_ocupado)::DECIMAL(22, 4) AS m3, sum(valor_material)::DECIMAL(24, 2) AS stock_value
FROM estoque_snapshot
JOIN item ON item.id = item_id
WHERE dt_foto = (SELECT max(dt_foto) FROM estoque_snapshot) AND qtde_saldo > 0
GROUP BY sk_cliente, idle_band
