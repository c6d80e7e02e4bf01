SELECT sk_item AS item_id, count(*) FILTER (fl_vencido) AS expired_lots,
       count(*) FILTER (fl_validade_invalida) AS absurd_lots,
       min(dt_validade) FILTER (fl_vencido) AS first_expiry, saldo_ultima_foto AS snapshot_balance,
       expired_lots > 0 AND saldo_ultima_foto > 0 AS fl_expired_in_stock
FROM ${ft_validade}
GROUP BY sk_item, saldo_ultima_foto
HAVING expired_lots + absurd_lots > 0
