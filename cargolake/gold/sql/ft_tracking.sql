SELECT l.id,
       strftime(dt_solicitacao, '%Y%m%d')::INT AS sk_data_solicitacao,
       strftime(promise, '%Y%m%d')::INT AS sk_data_prazo_cliente,
       strftime(prazo_interno, '%Y%m%d')::INT AS sk_data_prazo_interno,
       strftime(arrival, '%Y%m%d')::INT AS sk_data_entrega,
       o.organizacao_id AS sk_cliente, item_id AS sk_item, municipio_id AS sk_geografia,
       modalidade_id AS sk_modalidade, transportador, sk_veiculo,
       motivo_atraso_id AS sk_motivo_atraso, l.ss, quantidade, valor_total AS valor_item,
       (quantidade::DECIMAL(20, 0) * i.peso_kg)::DECIMAL(21, 3) AS peso_kg,
       quantidade * cm3::DOUBLE / 1e6 AS m3,
       arrival IS NOT NULL AS fl_entregue,
       arrival <= promise AS fl_no_prazo,
       list_contains(incidents, 'OCORRENCIA') AS fl_ocorrencia,
       list_contains(incidents, 'REENTREGA') AS fl_reentrega,
       list_contains(incidents, 'DEVOLUCAO') AS fl_devolucao,
       l.ss IN (SELECT ss FROM ${early_phases}) AS fl_timeline_inconsistente,
       has_delivery_date AND arrival IS NULL AS fl_data_entrega_invalida,
       if(arrival > promise, arrival - promise, 0)::INT AS dias_atraso,
       year(dt_solicitacao)::INT AS ano
FROM pedido_item l
JOIN ${described_orders} o ON o.ss = l.ss
JOIN ${measured_items} i ON i.id = l.item_id
