FROM (VALUES
    ('cnpj_format',
        (SELECT count(*) FROM organizacao WHERE NOT regexp_full_match(cnpj, '[0-9]{14}'))),
    ('cep_format', (SELECT count(*) FROM endereco WHERE NOT regexp_full_match(cep, '[0-9]{8}'))),
    ('otif_range',
        (SELECT count(*) FROM organizacao WHERE otif_contratual < 0 OR otif_contratual > 1)),
    ('item_measures', (
        SELECT count(*) FROM item
        WHERE list_min([peso_kg, altura_cm, largura_cm, comprimento_cm]) <= 0)),
    ('parceria_domain', (
        SELECT count(*) FROM organizacao WHERE tipo_parceria NOT IN ('CLIENTE', 'BASE', 'MATRIZ'))),
    ('origem_domain',
        (SELECT count(*) FROM pedido WHERE origem NOT IN ('API', 'GRADE', 'WEB', 'OUTROS'))),
    ('destino_domain', (
        SELECT count(*) FROM pedido
        WHERE tipo_destino NOT IN ('LOJA', 'BASE', 'DISTRIBUIDOR', 'REPS'))),
    ('movimento_domain', (
        SELECT count(*) FROM movimento_estoque
        WHERE tipo NOT IN ('ENTRADA', 'SAIDA', 'AJUSTE', 'TRANSFERENCIA', 'INVENTARIO'))),
    ('categoria_domain', (
        SELECT count(*) FROM lancamento
        WHERE tipo = 'CUSTO' AND categoria NOT IN (
            'CUSTO_FRETE', 'DEV_REENTREGA', 'COLETA', 'INSUMOS', 'MAO_DE_OBRA', 'IMPOSTO_DIFAL'))),
    ('frete_required', (SELECT count(*) - count(valor_frete) FROM lancamento WHERE tipo = 'FRETE')),
    ('armazenagem_required', (
        SELECT count(*) FROM lancamento
        WHERE tipo = 'ARMAZENAGEM' AND (m3_medio IS NULL OR valor_material_medio IS NULL)))
) checks (check_name, violations)
