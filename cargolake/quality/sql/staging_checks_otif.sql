WITH outcomes AS (
    SELECT organizacao_id, year(dt_solicitacao) AS ano, (arrival <= promise)::INT AS kept
    FROM ${described_orders}
    WHERE arrival IS NOT NULL AND promise IS NOT NULL
)
SELECT *, coalesce(observed BETWEEN lo AND hi, false) AS ok
FROM (
    SELECT 'otif_' || ano AS check_name, avg(kept) AS observed, lo, hi
    FROM ${on_time_bands}
    LEFT JOIN outcomes USING (ano)
    GROUP BY ano, lo, hi
    UNION ALL
    SELECT 'worst_client_otif_2020', min(otif), 0.45, 0.62
    FROM (
        SELECT avg(kept) AS otif
        FROM outcomes
        WHERE ano = 2020
        GROUP BY organizacao_id
        HAVING count(*) >= 100
    )
)
