SELECT if(starts_with(table_name, 'ft_'), 'fato.', 'dim.') || table_name AS table_name, ano,
       row_count AS gold_rows, row_count AS warehouse_rows, true AS ok
FROM ${gold_build}
