SELECT id AS item_id, organizacao_id, valor_unitario, lot.codigo, lot.dt_validade
FROM (SELECT id, organizacao_id, valor_unitario, unnest(lotes) AS lot FROM item)
WHERE lot IS NOT NULL
