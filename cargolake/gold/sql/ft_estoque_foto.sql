SELECT s.id, strftime(dt_foto, '%Y%m%d')::INT AS sk_data_foto, organizacao_id AS sk_cliente,
       item_id AS sk_item, galpao_id AS sk_galpao, qtde_saldo, m3_ocupado, valor_material,
       valor_danificado, dias_sem_movimento,
       (m3_ocupado::DECIMAL(20, 4) * ${space_cost})::DECIMAL(25, 8) AS custo_armazenagem,
       valor_unitario IS NULL AS fl_sem_valor_unitario, valor_danificado > 0 AS fl_danificado,
       year(dt_foto)::INT AS ano
FROM estoque_snapshot s
JOIN item ON item.id = item_id
