WITH towns AS (
    FROM cadastro
    WHERE tabela = 'municipio' AND regiao_id IN (SELECT id FROM cadastro WHERE tabela = 'regiao')
)
SELECT ss, region.id AS regiao_id, region.nome AS regiao_comercial,
       CASE WHEN of_town IS NOT NULL THEN 'TOWN' WHEN of_state IS NOT NULL THEN 'STATE' ELSE 'NONE'
       END AS matched_by
FROM (
    SELECT ss,
           (SELECT arg_min(regiao_id, id) FROM towns t WHERE t.nome = p.cidade AND t.uf = p.uf)
               AS of_town,
           (
               SELECT regiao_id FROM towns t WHERE t.uf = p.uf
               GROUP BY regiao_id ORDER BY count(*) DESC, regiao_id LIMIT 1
           ) AS of_state
    FROM pedido p
)
LEFT JOIN cadastro region ON region.id = coalesce(of_town, of_state)
