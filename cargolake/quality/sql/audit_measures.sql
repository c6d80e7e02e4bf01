-- The measure of every finding of the three audits.
SELECT rule AS code, executed AS measure FROM ${silver_build} WHERE rule <> 'EST-03'
UNION ALL
SELECT 'CAD-01', count(*) FROM cadastro WHERE tabela = 'meta_frete'
UNION ALL
SELECT 'PED-03', count(dt_entrega)
FROM ${silver_entrega}
WHERE ss IN (SELECT ss FROM ${early_phases})
UNION ALL
SELECT 'EST-02', count(DISTINCT sk_item)
FROM ${ft_validade}
WHERE fl_vencido AND saldo_ultima_foto > 0
UNION ALL
SELECT 'EST-03', count(*) FROM ${ledger_reconciliation} WHERE ledger_balance < 0
UNION ALL
SELECT 'FIN-02', 4 - count(DISTINCT categoria)
FROM lancamento
WHERE tipo = 'CUSTO' AND categoria IN ('COLETA', 'INSUMOS', 'MAO_DE_OBRA', 'IMPOSTO_DIFAL')
