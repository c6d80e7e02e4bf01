SELECT strftime(expiry, '%Y%m%d')::INT AS sk_data_validade, organizacao_id AS sk_cliente,
       item_id AS sk_item, codigo AS lote, expiry AS dt_validade,
       stated > DATE '2040-01-01' AS fl_validade_invalida,
       expiry < DATE '2026-09-01' AS fl_vencido,
       (expiry - DATE '2026-09-01')::INT AS dias_para_vencer,
       coalesce(balance, 0) AS saldo_ultima_foto,
       (coalesce(balance, 0) * valor_unitario)::DECIMAL(30, 2) AS valor_em_estoque,
       year(stated)::INT AS ano
FROM (
    SELECT * EXCLUDE (dt_validade), dt_validade AS stated,
           if(dt_validade > DATE '2040-01-01', NULL, dt_validade) AS expiry
    FROM ${listed_lots}
)
LEFT JOIN ${snapshot_balances} USING (item_id)
