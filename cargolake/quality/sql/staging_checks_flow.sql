SELECT check_name, observed, lo::DOUBLE AS lo, hi::DOUBLE AS hi,
       coalesce(observed BETWEEN lo::DOUBLE AND hi::DOUBLE, false) AS ok
FROM (
    SELECT 'phase_' || lower(code) AS check_name,
           (
               SELECT count(DISTINCT ss)
               FROM pedido_fase
               JOIN cadastro f ON f.tabela = 'fase' AND f.id = fase_id
               WHERE f.codigo = code
           ) / (SELECT nullif(count(*), 0) FROM pedido) AS observed,
           lo, hi
    FROM (VALUES ('EA', 0.999, 1), ('DC', 0.60, 0.95), ('EX', 0.10, 0.90)) bands (code, lo, hi)
    UNION ALL
    SELECT 'ec_with_delivery', avg((dt_entrega IS NOT NULL)::INT), 0.99, 1
    FROM pedido
    LEFT JOIN entrega USING (ss)
    WHERE fase_id IN (SELECT id FROM cadastro WHERE tabela = 'fase' AND codigo = 'EC')
    UNION ALL
    SELECT 'sentinel_dates',
           avg((dt_entrega::DATE NOT BETWEEN DATE '1900-01-02' AND DATE '2029-12-31')::INT),
           0.001, 0.02
    FROM entrega
    UNION ALL
    SELECT 'no_arrival', avg((dt_chegada IS NULL)::INT), 0.05, 0.15 FROM agendamento
    UNION ALL
    SELECT 'item_without_value', avg((valor_unitario IS NULL)::INT), 0.005, 0.03 FROM item
    UNION ALL
    SELECT 'order_without_lines', avg((ss NOT IN (SELECT ss FROM pedido_item))::INT), 0, 0.005
    FROM pedido
)
