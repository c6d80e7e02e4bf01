SELECT *, coalesce(observed BETWEEN lo AND hi, false) AS ok
FROM (
    SELECT 'orders_per_month_' || ano AS check_name, observed, lo::DOUBLE AS lo, hi::DOUBLE AS hi
    FROM (
        SELECT unnest(range(2020, 2027)) AS ano,
               unnest([6000, 8000, 9000, 11000, 13000, 15000, 16000]) AS lo,
               unnest([9500, 11500, 13000, 15000, 17500, 19500, 21000]) AS hi
    )
    LEFT JOIN (
        SELECT year(dt_solicitacao) AS ano,
               count(*) / count(DISTINCT month(dt_solicitacao)) AS observed
        FROM pedido
        GROUP BY ano
    ) USING (ano)
    UNION ALL
    SELECT 'lines_per_order', coalesce(count(*) / nullif(count(DISTINCT ss), 0), 0), 3, 7
    FROM pedido_item
    UNION ALL
    SELECT 'total_lines', count(*), 4000000, 9000000 FROM pedido_item
    UNION ALL
    SELECT 'top5_client_share', coalesce(sum(orders) FILTER (place <= 5) / sum(orders), 0),
           0.5, 0.75
    FROM (
        SELECT count(*) AS orders, row_number() OVER (ORDER BY count(*) DESC) AS place
        FROM pedido
        GROUP BY organizacao_id
    )
)
