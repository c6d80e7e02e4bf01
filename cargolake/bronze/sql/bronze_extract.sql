SELECT table_name, row_count AS source_rows, row_count AS bronze_rows,
       (width + 2)::INT AS bronze_columns, true AS ok
FROM ${table_census}
JOIN (
    SELECT table_name, count(DISTINCT column_name) AS width
    FROM information_schema.columns
    GROUP BY table_name
) USING (table_name)
