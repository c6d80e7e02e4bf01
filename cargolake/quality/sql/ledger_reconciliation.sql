SELECT item_id, moved AS ledger_balance, balance AS snapshot_balance, moved - balance AS difference,
       CASE
           WHEN moved = balance THEN 'MATCH'
           WHEN moved <> balance THEN 'DIFFERS'
           WHEN balance IS NULL THEN 'LEDGER_ONLY'
           ELSE 'SNAPSHOT_ONLY'
       END AS status,
       coalesce(moved < 0, false) AS fl_negative
FROM (SELECT item_id, sum(quantidade)::BIGINT AS moved FROM movimento_estoque GROUP BY item_id)
FULL JOIN ${snapshot_balances} USING (item_id)
