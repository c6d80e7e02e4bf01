SELECT item_id, codigo,
       CASE WHEN l.dt_validade <= DATE '2040-01-01' THEN l.dt_validade END AS dt_validade,
       l.dt_validade AS dt_validade_original,
       l.dt_validade > DATE '2040-01-01' AS fl_validade_invalida
FROM ${listed_lots} l
