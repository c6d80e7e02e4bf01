SELECT id AS agendamento,
       strftime(dt_prevista_chegada, '%Y%m%d')::INT AS sk_data_prevista,
       strftime(dt_chegada, '%Y%m%d')::INT AS sk_data_chegada,
       organizacao_id AS sk_cliente, galpao_id AS sk_galpao, sk_fornecedor, sk_veiculo,
       peso_geral, peso_cubado, qtde_volumes, m3,
       greatest(
           epoch(date_trunc('minute', dt_chegada) - date_trunc('minute', dt_prevista_chegada)) / 60,
           0
       )::BIGINT AS minutos_atraso,
       dt_chegada IS NOT NULL AS fl_chegou, status = 'NO_SHOW' AS fl_no_show,
       dt_cancelamento IS NOT NULL AS fl_cancelado,
       coalesce(list_count(ocorrencias), 0) > 0 AS fl_com_ocorrencia, fl_agendamento_web,
       coalesce(worth, 0)::DECIMAL(30, 2) AS valor_recebido, year(dt_cadastro)::INT AS ano
FROM agendamento
LEFT JOIN ${dim_fornecedor} USING (fornecedor)
LEFT JOIN ${dim_veiculo} USING (tipo_veiculo)
LEFT JOIN (
    SELECT appointment AS id, sum(worth) AS worth FROM ${received_lines} GROUP BY appointment
) USING (id)
