SELECT *, bool_and(ok) OVER () AS approved
FROM (
    SELECT 'volume' AS family, * FROM ${staging_checks_volume}
    UNION ALL SELECT 'otif', * FROM ${staging_checks_otif}
    UNION ALL SELECT 'flow', * FROM ${staging_checks_flow}
    UNION ALL SELECT 'margin', * FROM ${staging_checks_margin}
)
