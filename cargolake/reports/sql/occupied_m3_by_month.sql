SELECT strftime(dt_foto, '%Y-%m') AS ano_mes, sum(m3_ocupado)::DECIMAL(22, 4) AS m3,
       count(DISTINCT dt_foto) AS snapshot_dates
FROM estoque_snapshot
WHERE item_id IN (SELECT id FROM item) AND dt_foto BETWEEN DATE '2019-01-01' AND DATE '2026-08-31'
GROUP BY ano_mes
