SELECT item_id, sum(qtde_saldo)::BIGINT AS balance
FROM estoque_snapshot
WHERE dt_foto = (SELECT max(dt_foto) FROM estoque_snapshot)
GROUP BY item_id
