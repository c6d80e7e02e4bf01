WITH margin AS MATERIALIZED ${ft_mc_operacao}
SELECT *, coalesce(observed BETWEEN lo AND hi, false) AS ok
FROM (
    SELECT 'promise_otif_' || ano AS check_name, otif AS observed, lo, hi
    FROM ${on_time_bands}
    LEFT JOIN ${otif_by_promise_year} USING (ano)
    UNION ALL
    SELECT 'fact_margin_transport', sum(mc) / nullif(sum(receita), 0), 0.35, 0.60
    FROM margin
    WHERE sk_tipo_operacao = 1
    UNION ALL
    SELECT 'fact_margin_storage', sum(mc) / nullif(sum(receita), 0), 0, 0.15
    FROM margin
    WHERE sk_tipo_operacao = 2
    UNION ALL
    SELECT 'tracking_years', count(DISTINCT ano), 7, 7 FROM ${ft_tracking}
    UNION ALL
    SELECT 'phantom_rows', count(*), 0, 0 FROM margin WHERE ano <> -1 AND (ano < 2020 OR ano > 2027)
    UNION ALL
    SELECT 'invalid_member_rows', count(*), 73, 73 FROM margin WHERE ano = -1
)
