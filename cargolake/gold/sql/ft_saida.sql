SELECT m.id, strftime(dt_movimento, '%Y%m%d')::INT AS sk_data_saida,
       organizacao_id AS sk_cliente, item_id AS sk_item, galpao_id AS sk_galpao,
       modalidade_id AS sk_modalidade, m.ss, -(m.quantidade::BIGINT) AS quantidade,
       (handled - dt_solicitacao::DATE)::INT AS dias_manuseio,
       (picked_up - handled)::INT AS dias_retirada,
       status = 'DIFFERS' AS fl_razao_nao_concilia,
       m.ss IN (SELECT ss FROM ${early_phases}) AS fl_timeline_inconsistente,
       year(dt_movimento)::INT AS ano
FROM movimento_estoque m
JOIN pedido p ON p.ss = m.ss
JOIN ${ledger_reconciliation} USING (item_id)
LEFT JOIN (
    SELECT ss,
           min(dt_saida::DATE) FILTER (codigo = 'ME') AS handled,
           min(dt_entrada::DATE) FILTER (codigo = 'EC') AS picked_up
    FROM pedido_fase
    JOIN cadastro f ON f.tabela = 'fase' AND f.id = fase_id
    GROUP BY ss
) milestones ON milestones.ss = m.ss
WHERE m.tipo = 'SAIDA'
