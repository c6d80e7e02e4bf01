SELECT id, organizacao_id, cod_item, valor_unitario,
       valor_unitario IS NULL AS fl_sem_valor_unitario,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM ${dead_item_columns})
           AS dropped_columns
FROM item
