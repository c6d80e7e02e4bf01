UNPIVOT (
    SELECT count(*) FILTER (credible AND days_late IS NULL) AS no_promise,
           count(*) FILTER (credible AND days_late > 0 AND unexplained) AS late_without_reason,
           count(*) FILTER (credible AND days_late <= 0 AND NOT unexplained) AS on_time_with_reason,
           count(*) FILTER (ano > 2027 AND unexplained) AS future_date_without_reason
    FROM (
        SELECT year(dt_entrega) AS ano, ano BETWEEN 2019 AND 2027 AS credible,
               dt_entrega::DATE - prazo_inicial_cliente AS days_late,
               motivo_atraso_id IS NULL AS unexplained
        FROM entrega
    )
) ON COLUMNS(*) INTO NAME check_name VALUE violations
