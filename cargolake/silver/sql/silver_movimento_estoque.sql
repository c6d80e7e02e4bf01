SELECT id, item_id, tipo, quantidade, status = 'DIFFERS' AS fl_razao_nao_concilia
FROM movimento_estoque
JOIN ${ledger_reconciliation} USING (item_id)
