-- One row per order and phase that was entered before its predecessor.
SELECT ss, codigo
FROM (
    SELECT p.ss, f.ordem, f.id, f.codigo, min(p.dt_entrada) AS entered
    FROM pedido_fase p
    JOIN cadastro f ON f.id = p.fase_id AND f.tabela = 'fase' AND f.ordem IS NOT NULL
    GROUP BY ALL
)
QUALIFY entered < lag(entered) OVER (PARTITION BY ss ORDER BY ordem, id)
