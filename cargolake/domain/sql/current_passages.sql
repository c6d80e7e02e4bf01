SELECT ss, fase_id, id, dt_entrada, dt_saida, usuario_id, _carregado_em
FROM pedido_fase
QUALIFY row_number() OVER (
    PARTITION BY ss, fase_id
    ORDER BY _carregado_em DESC, dt_saida DESC NULLS LAST, dt_entrada DESC, id DESC,
             usuario_id DESC NULLS LAST
) = 1
