WITH towns AS (SELECT sk_geografia FROM ${dim_geografia} WHERE uf = 'XA'),
     items AS (SELECT sk_item FROM ${dim_item} WHERE grupo = 'FRASCO'),
     sites AS (SELECT sk_galpao FROM ${dim_galpao} WHERE codigo = 'AZ01'),
     modes AS (SELECT id FROM cadastro WHERE tabela = 'modalidade' AND codigo = 'AEREO'),
     facts AS (
         SELECT sk_data_foto AS day, true AS home, true AS air,
                sk_item IN (FROM items) AND sk_galpao IN (FROM sites) AS flasks,
                if(day = max(sk_data_foto) OVER (PARTITION BY sk_data_foto // 100),
                   valor_material, 0) AS stock
         FROM ${ft_estoque_foto}
         UNION ALL BY NAME
         SELECT sk_data_recebimento AS day, true AS home, true AS air, quantidade AS received,
                sk_item IN (FROM items) AND sk_galpao IN (FROM sites) AS flasks
         FROM ${ft_recebimento}
         UNION ALL BY NAME
         SELECT sk_data_saida AS day, true AS home, sk_modalidade IN (FROM modes) AS air,
                sk_item IN (FROM items) AND sk_galpao IN (FROM sites) AS flasks,
                quantidade AS issued
         FROM ${ft_saida}
         UNION ALL BY NAME
         SELECT sk_competencia AS day, sk_geografia IN (FROM towns) AS home, true AS flasks,
                sk_modalidade IN (FROM modes) AS air, valor_frete_icms AS freight
         FROM ${ft_frete}
         UNION ALL BY NAME
         SELECT sk_data_prevista AS day, true AS home, true AS air,
                sk_galpao IN (FROM sites) AS flasks, 1 AS appointment
         FROM ${ft_agendamento}
         UNION ALL BY NAME
         SELECT sk_data_validade AS day, true AS home, true AS air,
                sk_item IN (FROM items) AS flasks, 1 AS lot
         FROM ${ft_validade}
         UNION ALL BY NAME
         SELECT sk_data_inicio AS day, true AS home, true AS air,
                sk_galpao IN (FROM sites) AS flasks, 1 AS stock_take
         FROM ${ft_inventario}
         UNION ALL BY NAME
         SELECT sk_data_prazo_cliente AS day, sk_geografia IN (FROM towns) AS home,
                sk_modalidade IN (FROM modes) AS air, sk_item IN (FROM items) AS flasks,
                ss, fl_entregue, fl_no_prazo
         FROM ${ft_tracking}
     )
SELECT selection, printf('%04d-%02d', day // 10000, day // 100 % 100) AS ano_mes,
       coalesce(sum(stock), 0)::DECIMAL(24, 2) AS stock_value,
       coalesce(sum(received), 0)::BIGINT AS received_units,
       coalesce(sum(issued), 0)::BIGINT AS issued_units,
       coalesce(sum(freight), 0)::DECIMAL(24, 2) AS freight_revenue,
       count(appointment) AS appointments, count(lot) AS expiring_lots,
       count(stock_take) AS stock_takes, count(DISTINCT ss) AS promised,
       count(DISTINCT ss) FILTER (fl_entregue) AS delivered,
       count(DISTINCT ss) FILTER (fl_no_prazo) AS on_time, on_time / nullif(delivered, 0) AS otif
FROM (
    SELECT 'all' AS selection, * FROM facts
    UNION ALL SELECT 'home', * FROM facts WHERE home AND day BETWEEN 20250101 AND 20260831
    UNION ALL SELECT 'flasks', * FROM facts WHERE flasks
    UNION ALL SELECT 'air', * FROM facts WHERE air
)
WHERE day BETWEEN 20190101 AND 20271231
GROUP BY selection, ano_mes
