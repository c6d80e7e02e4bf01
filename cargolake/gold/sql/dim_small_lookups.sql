SELECT 'dim_' || tabela AS dimension, id AS sk, codigo, nome AS descricao,
       if(tabela = 'fase', ordem, NULL) AS ordem,
       if(tabela = 'fase', fl_esporadica, NULL) AS fl_esporadica
FROM cadastro
WHERE tabela IN ('modalidade', 'fase', 'transportador', 'motivo_atraso')
UNION ALL BY NAME
SELECT 'dim_tipo_operacao' AS dimension, unnest(range(1, 6)) AS sk,
       unnest(['TRANSPORTE', 'ARMAZENAGEM', 'COLETA', 'POSITIVACAO', 'SERVICO_COMPLEMENTAR'])
           AS codigo
UNION ALL BY NAME
SELECT 'dim_faixa_peso' AS dimension, unnest(range(1, 6)) AS sk,
       unnest([0, 30, 100, 300, 1000]) AS peso_min, unnest([30, 100, 300, 1000]) AS peso_max
UNION ALL BY NAME
SELECT 'dim_meta_frete' AS dimension, goal.id AS sk, goal.codigo, region.nome AS descricao,
       goal.valor AS target_rs_kg
FROM cadastro goal
JOIN cadastro region ON region.tabela = 'regiao' AND region.id = goal.regiao_id
WHERE goal.tabela = 'meta_frete'
