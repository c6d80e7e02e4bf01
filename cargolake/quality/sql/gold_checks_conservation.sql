SELECT check_name, round(gold)::BIGINT AS gold_value, round(silver)::BIGINT AS silver_value,
       coalesce(round(gold) = round(silver), false) AS ok
FROM (VALUES
    ('tracking_rows', (SELECT count(*) FROM ${ft_tracking}), (SELECT count(*) FROM pedido_item)),
    ('tracking_orders',
        (SELECT count(DISTINCT ss) FROM ${ft_tracking}), (SELECT count(*) FROM pedido)),
    ('snapshot_rows',
        (SELECT count(*) FROM ${ft_estoque_foto}), (SELECT count(*) FROM estoque_snapshot)),
    ('freight_revenue',
        (SELECT sum(valor_frete_icms) FROM ${ft_frete}),
        (SELECT sum(valor) FROM lancamento WHERE tipo = 'FRETE')),
    ('margin_transport_revenue',
        (SELECT sum(receita) FROM ${ft_mc_operacao} WHERE sk_tipo_operacao = 1),
        (SELECT sum(valor) FROM lancamento WHERE tipo = 'FRETE')),
    ('margin_storage_revenue',
        (SELECT sum(receita) FROM ${ft_mc_operacao} WHERE sk_tipo_operacao = 2),
        (SELECT sum(valor) FROM lancamento WHERE tipo = 'ARMAZENAGEM'))
) checks (check_name, gold, silver)
