SELECT strftime(take.dt_inicio, '%Y%m%d')::INT AS sk_data_inicio, id AS sk_galpao,
       take.numero AS inventario,
       (take.dt_termino::DATE - take.dt_inicio::DATE)::INT AS dias_duracao, take.status,
       take.status = 'CONCLUIDO' AS fl_realizado, year(take.dt_inicio)::INT AS ano
FROM (SELECT id, unnest(inventarios) AS take FROM cadastro WHERE tabela = 'galpao')
WHERE take IS NOT NULL
