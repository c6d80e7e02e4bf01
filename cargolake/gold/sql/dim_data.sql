SELECT coalesce(strftime(data, '%Y%m%d')::INT, -1) AS sk_data, data,
       coalesce(year(data), -1)::INT AS ano, month(data)::INT AS mes,
       coalesce(strftime(data, '%Y-%m'), 'inválida') AS ano_mes, quarter(data)::INT AS trimestre,
       isodow(data)::INT AS dia_semana_iso, isodow(data) > 5 AS fl_fim_de_semana
FROM (
    SELECT range::DATE AS data FROM range(DATE '2019-01-01', DATE '2028-01-01', INTERVAL 1 DAY)
    UNION ALL
    SELECT NULL
)
