-- Every order with its town, carrier, vehicle, incidents and cleaned delivery.
SELECT p.ss, p.organizacao_id, p.modalidade_id, p.tipo_destino, p.valor_orcamento,
       p.dt_solicitacao, a.municipio_id, v.sk_veiculo,
       list_min([m.transportador FOR m IN p.minutas]) AS transportador,
       coalesce([o.tipo FOR o IN p.ocorrencias IF o.tipo IS NOT NULL], []) AS incidents,
       e.prazo_inicial_cliente AS promise, e.prazo_interno, e.motivo_atraso_id,
       CASE WHEN year(e.dt_entrega) BETWEEN 2019 AND 2027 THEN e.dt_entrega::DATE END AS arrival,
       e.dt_entrega IS NOT NULL AS has_delivery_date
FROM pedido p
LEFT JOIN entrega e ON e.ss = p.ss
LEFT JOIN endereco a ON a.id = p.endereco_entrega_id
LEFT JOIN ${dim_veiculo} v ON v.tipo_veiculo = list_min([m.tipo_veiculo FOR m IN p.minutas])
