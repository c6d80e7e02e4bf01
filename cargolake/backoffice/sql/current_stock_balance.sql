SELECT item_id, galpao_id, dt_foto, qtde_saldo AS saldo,
       round(qtde_saldo * 0.06)::INT AS reservado, round(qtde_saldo * 0.12)::INT AS em_cota,
       posicao_id
FROM estoque_snapshot
LEFT JOIN (
    SELECT galpao_id, min(posicao_id) AS posicao_id FROM movimento_estoque GROUP BY galpao_id
) USING (galpao_id)
QUALIFY dt_foto = max(dt_foto) OVER ()
