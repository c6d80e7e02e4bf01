SELECT strftime(dt_recebimento, '%Y%m%d')::INT AS sk_data_recebimento,
       organizacao_id AS sk_cliente, item_id AS sk_item, galpao_id AS sk_galpao, sk_fornecedor,
       ordem AS ordem_recebimento, quantidade, worth::DECIMAL(23, 2) AS valor_recebido,
       quantidade * cm3::DOUBLE / 1e6 AS m3_recebida,
       receiving_days AS dias_recebimento, release_days AS dias_cota,
       valor_unitario IS NULL AS fl_sem_valor_unitario, year(dt_recebimento)::INT AS ano
FROM ${received_lines}
LEFT JOIN ${dim_fornecedor} USING (fornecedor)
