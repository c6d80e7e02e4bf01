-- Quotients are rounded in whole numbers, since division would go through floats.
SELECT invoices, tokens AS token_invoices,
       ((2000 * tokens + invoices) // nullif(2 * invoices, 0) * 0.1)::DECIMAL(4, 1) AS pct_token,
       ((2 * cents + sign(cents) * invoices) // (2 * invoices) * 0.01)::DECIMAL(14, 2)
           AS ticket_all,
       ((2 * real_cents + invoices - tokens) // (2 * (invoices - tokens)) * 0.01)::DECIMAL(14, 2)
           AS ticket_without_token
FROM (
    SELECT count(*) AS invoices, count(*) FILTER (valor <= 0.05) AS tokens,
           (100 * sum(valor))::BIGINT AS cents,
           (100 * sum(valor) FILTER (valor > 0.05))::BIGINT AS real_cents
    FROM lancamento
    WHERE tipo = 'FRETE'
)
