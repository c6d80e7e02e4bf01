SELECT codigo, count(*) AS violations, count(DISTINCT ss) AS affected_orders,
       count(DISTINCT ss) FILTER (fl_data_entrega_invalida) AS with_impossible_date,
       count(DISTINCT ss) FILTER (dt_entrega IS NOT NULL) AS with_plausible_date
FROM ${early_phases}
LEFT JOIN ${silver_entrega} USING (ss)
GROUP BY ROLLUP (codigo)
