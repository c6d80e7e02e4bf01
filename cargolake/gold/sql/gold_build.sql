SELECT table_name, ano::INT AS ano, sum(members)::BIGINT AS row_count
FROM (
    SELECT 'ft_tracking' AS table_name, ano, 1 AS members FROM ${ft_tracking}
    UNION ALL SELECT 'ft_saida', ano, 1 FROM ${ft_saida}
    UNION ALL SELECT 'ft_recebimento', ano, 1 FROM ${ft_recebimento}
    UNION ALL SELECT 'ft_agendamento', ano, 1 FROM ${ft_agendamento}
    UNION ALL SELECT 'ft_estoque_foto', ano, 1 FROM ${ft_estoque_foto}
    UNION ALL SELECT 'ft_validade', ano, 1 FROM ${ft_validade}
    UNION ALL SELECT 'ft_inventario', ano, 1 FROM ${ft_inventario}
    UNION ALL SELECT 'ft_frete', ano, 1 FROM ${ft_frete}
    UNION ALL SELECT 'ft_mc_operacao', ano, 1 FROM ${ft_mc_operacao}
    UNION ALL SELECT 'ft_armazenagem_cobranca', ano, 1 FROM ${ft_armazenagem_cobranca}
    UNION ALL SELECT 'dim_data', NULL, count(*) FROM ${dim_data}
    UNION ALL SELECT 'dim_cliente', NULL, count(*) FROM ${dim_cliente}
    UNION ALL SELECT 'dim_item', NULL, count(*) FROM ${dim_item}
    UNION ALL SELECT 'dim_geografia', NULL, count(*) FROM ${dim_geografia}
    UNION ALL SELECT 'dim_galpao', NULL, count(*) FROM ${dim_galpao}
    UNION ALL SELECT 'dim_veiculo', NULL, count(*) FROM ${dim_veiculo}
    UNION ALL SELECT 'dim_fornecedor', NULL, count(*) FROM ${dim_fornecedor}
    UNION ALL SELECT dimension, NULL, 1 FROM ${dim_small_lookups}
    UNION ALL SELECT 'dim_' || unnest(
        ['modalidade', 'fase', 'transportador', 'motivo_atraso', 'meta_frete']
    ), NULL, 0
)
GROUP BY table_name, ano
