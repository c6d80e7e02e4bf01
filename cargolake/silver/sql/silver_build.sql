SELECT rule, expected::BIGINT AS expected, executed, expected = executed AS ok
FROM (VALUES
    ('CAD-02', 112, (SELECT count(*) - count(valor_unitario) FROM item)),
    ('CAD-03', 4, (SELECT count(*) FROM ${dead_item_columns})),
    ('PED-01', 5126, (SELECT count(*) FROM ${silver_entrega} WHERE fl_data_entrega_invalida)),
    ('PED-02', 26262, (SELECT count(DISTINCT ss) FROM ${early_phases})),
    ('EST-01', 47, (SELECT count(*) FROM ${silver_lote} WHERE fl_validade_invalida)),
    ('EST-03', 1983, (SELECT count(*) FROM ${ledger_reconciliation} WHERE status = 'DIFFERS')),
    ('FIN-01', 124108, (SELECT count(*) FROM ${silver_lancamento} WHERE fl_frete_simbolico)),
    ('FIN-03', 73, (SELECT count(*) FROM ${silver_lancamento} WHERE fl_competencia_invalida))
) audit (rule, expected, executed)
