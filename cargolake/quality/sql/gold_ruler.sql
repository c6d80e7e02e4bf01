SELECT *, bool_and(ok) OVER () AS approved
FROM (
    SELECT 'conservation' AS family, check_name, gold_value::DOUBLE AS observed, ok
    FROM ${gold_checks_conservation}
    UNION ALL SELECT 'keys', check_name, observed, ok FROM ${gold_checks_keys}
    UNION ALL SELECT 'indicators', check_name, observed, ok FROM ${gold_checks_indicators}
)
