-- Each scored order's outcome, and the earlier share of late orders in its delivery mode.
SELECT ss, arrival > promise AS late,
       avg(late::INT) FILTER (year(dt_solicitacao) < 2024) OVER (PARTITION BY modalidade_id)
           AS baseline
FROM ${described_orders}
QUALIFY year(dt_solicitacao) >= 2024
