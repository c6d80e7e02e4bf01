-- Entries of appointments that name an item of their client.
SELECT a.id AS appointment, a.organizacao_id, galpao_id, fornecedor, i.id AS item_id, cm3,
       valor_unitario, entry.ordem, entry.quantidade, entry.dt_recebimento,
       entry.quantidade::DECIMAL(20, 0) * valor_unitario AS worth,
       (entry.dt_recebimento - entry.dt_transporte)::INT AS receiving_days,
       (entry.dt_subida_cota - entry.dt_recebimento)::INT AS release_days
FROM (
    SELECT id, organizacao_id, galpao_id, fornecedor, unnest(recebimentos) AS entry
    FROM agendamento
) a
JOIN (
    FROM ${measured_items} QUALIFY id = min(id) OVER (PARTITION BY organizacao_id, cod_item)
) i ON i.organizacao_id = a.organizacao_id AND i.cod_item = entry.cod_item
