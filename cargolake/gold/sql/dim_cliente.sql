SELECT id AS sk_cliente, sigla, nome_fantasia, porte, segmento, fl_entrega_agendada,
       otif_contratual, dt_inicio_contrato, dt_cancelamento, ativo
FROM organizacao
WHERE tipo_parceria = 'CLIENTE'
