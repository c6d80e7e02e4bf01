WITH keys(check_name, a, b) AS (
         SELECT 'lot_code', id::TEXT, unnest(lotes).codigo FROM item
         UNION ALL
         SELECT 'storage_tariff', id, unnest(tarifas_armazenagem).vigencia_inicio FROM organizacao
         UNION ALL SELECT 'order_manifest', ss, unnest(minutas).numero FROM pedido
         UNION ALL
         SELECT 'freight_target', regiao_id, codigo FROM cadastro WHERE tabela = 'meta_frete'
         UNION ALL SELECT 'phase_order', ordem, '' FROM cadastro WHERE tabela = 'fase'
         UNION ALL SELECT 'town_name', nome, uf FROM cadastro WHERE tabela = 'municipio'
         UNION ALL
         SELECT 'parameter_version', codigo, vigencia_inicio FROM cadastro
         WHERE tabela = 'parametro'
         UNION ALL SELECT 'warehouse_address', endereco_id, '' FROM cadastro WHERE tabela = 'galpao'
         UNION ALL
         SELECT 'lookup_code', tabela, codigo FROM cadastro
         WHERE tabela IN ('fase', 'modalidade', 'galpao', 'uf')
         UNION ALL
         SELECT 'lookup_name', tabela, nome FROM cadastro
         WHERE tabela IN ('regiao', 'motivo_atraso')
     ),
     domains(check_name, allowed) AS (
         SELECT 'porte_domain', porte IN ('MICRO', 'PEQUENA', 'MEDIA', 'GRANDE', 'MEGA')
         FROM organizacao
         UNION ALL
         SELECT 'endereco_domain', tipo IN ('SEDE', 'ENTREGA', 'GALPAO', 'COLETA') FROM endereco
         UNION ALL
         SELECT 'meta_domain', codigo IN ('LOJA', 'BASE', 'DISTRIBUIDOR', 'REPS')
         FROM cadastro WHERE tabela = 'meta_frete'
         UNION ALL
         SELECT 'ocorrencia_domain', unnest(ocorrencias).tipo
                    IN ('OCORRENCIA', 'DEVOLUCAO', 'REENTREGA', 'AVARIA', 'EVENTO')
         FROM pedido
     ),
     counts(check_name, checked, violations) AS (
         SELECT check_name, count(*), count(*) - count(DISTINCT (a, b))
         FROM keys WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
         UNION ALL
         SELECT check_name, count(allowed), count(*) FILTER (NOT allowed) FROM domains GROUP BY ALL
         UNION ALL
         SELECT unnest([
             'porte_domain', 'endereco_domain', 'meta_domain', 'ocorrencia_domain', 'lot_code',
             'storage_tariff', 'order_manifest', 'freight_target', 'phase_order', 'town_name',
             'parameter_version', 'warehouse_address', 'lookup_code', 'lookup_name'
         ]), 0, 0
     )
SELECT check_name, max(checked) AS checked, max(violations) AS violations FROM counts GROUP BY ALL
