SELECT ss, organizacao_id, dt_solicitacao, fase_id,
       ss IN (SELECT ss FROM ${early_phases}) AS fl_timeline_inconsistente
FROM pedido
