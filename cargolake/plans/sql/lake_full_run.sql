WITH staged AS (SELECT sum(row_count) FROM ${table_census}),
     modelled AS MATERIALIZED (SELECT sum(row_count) FROM ${gold_build})
SELECT stage, stage_order, tables_written, written::BIGINT AS rows_written,
       failed::INT AS failed_checks
FROM (VALUES
    ('staging_ruler', 1, 0, 0, (SELECT count(*) FROM ${staging_ruler} WHERE NOT ok)),
    ('bronze_extract', 2, 12, (FROM staged), 0),
    ('silver_build', 3, 13, (FROM staged) + (SELECT count(*) FROM ${listed_lots}),
        (SELECT count(*) FROM ${silver_build} WHERE NOT ok)),
    ('gold_build', 4, 24, (FROM modelled), 0),
    ('gold_ruler', 5, 0, 0, (SELECT count(*) FROM ${gold_ruler} WHERE NOT ok)),
    ('warehouse_load', 6, 24, (FROM modelled), 0)
) stages (stage, stage_order, tables_written, written, failed)
