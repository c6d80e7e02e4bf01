SELECT town.id AS sk_geografia, town.nome AS cidade, town.uf, state.nome AS nome_uf,
       state.regiao_geografica, region.nome AS regiao_comercial
FROM cadastro town
JOIN cadastro state ON state.tabela = 'uf' AND state.codigo = town.uf
LEFT JOIN cadastro region ON region.tabela = 'regiao' AND region.id = town.regiao_id
WHERE town.tabela = 'municipio'
QUALIFY state.id = min(state.id) OVER (PARTITION BY town.id)
