SELECT i.id AS sk_item, o.id AS sk_cliente, o.sigla AS sigla_cliente, cod_item, descricao, grupo,
       subgrupo, marca, categoria, peso_kg, cm3::DOUBLE / 1e6 AS m3_unitario, multiplo_saida,
       valor_unitario, valor_unitario IS NULL AS fl_sem_valor_unitario
FROM ${measured_items} i
JOIN organizacao o ON o.id = i.organizacao_id
