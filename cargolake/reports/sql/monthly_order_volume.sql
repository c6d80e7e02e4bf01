WITH months AS (
    SELECT date_trunc('month', dt_solicitacao) AS month_start, count(*) AS pedidos
    FROM ${tracked_orders}
    WHERE dt_solicitacao::DATE BETWEEN DATE '2019-01-01' AND DATE '2026-08-31'
    GROUP BY month_start
)
SELECT strftime(m.month_start, '%Y-%m') AS ano_mes, m.pedidos,
       m.month_start = (SELECT month_start FROM months ORDER BY pedidos DESC, month_start LIMIT 1)
           AS fl_peak,
       earlier.pedidos AS pedidos_prior_year,
       (m.pedidos - earlier.pedidos) / earlier.pedidos AS growth
FROM months m
LEFT JOIN months earlier ON earlier.month_start + INTERVAL 1 YEAR = m.month_start
