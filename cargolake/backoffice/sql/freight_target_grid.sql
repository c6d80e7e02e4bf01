SELECT regiao_id, tipo_destino, (base * factor)::DECIMAL(8, 3) AS standard_rs_kg,
       (
           SELECT valor
           FROM cadastro goal
           WHERE tabela = 'meta_frete' AND goal.regiao_id = grid.regiao_id AND codigo = tipo_destino
           ORDER BY id
           LIMIT 1
       ) AS stored_rs_kg
FROM (
    SELECT regiao_id, [0.9, 1.1, 1.4, 1.8, 2.6, 3.2][place] AS base,
           unnest(['LOJA', 'BASE', 'DISTRIBUIDOR', 'REPS']) AS tipo_destino,
           unnest([1.15, 0.85, 0.95, 1.05]) AS factor
    FROM (
        SELECT id AS regiao_id, row_number() OVER (ORDER BY id) AS place
        FROM cadastro
        WHERE tabela = 'regiao'
    )
) grid
