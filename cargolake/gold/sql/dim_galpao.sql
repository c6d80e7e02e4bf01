SELECT site.id AS sk_galpao, site.codigo, site.nome AS descricao, holder.sigla AS sigla_dona,
       holder.tipo_parceria AS tipo_dona, town.nome AS cidade, town.uf
FROM cadastro site
JOIN organizacao holder ON holder.id = site.organizacao_id
JOIN endereco place ON place.id = site.endereco_id
JOIN cadastro town ON town.tabela = 'municipio' AND town.id = place.municipio_id
WHERE site.tabela = 'galpao'
