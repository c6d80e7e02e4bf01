SELECT fase_id, ano, codigo, count(*) AS passages, count(*) - count(elapsed) AS still_open,
       count(*) FILTER (elapsed < 0) AS negative,
       count(*) FILTER (elapsed >= 0 AND NOT past_limit AND NOT past_target) AS within_target,
       count(*) FILTER (elapsed >= 0 AND NOT past_limit AND past_target) AS over_target,
       count(*) FILTER (elapsed >= 0 AND past_limit) AS over_limit,
       avg(elapsed) FILTER (elapsed >= 0) AS avg_hours
FROM (
    SELECT *, (elapsed > horas_uteis_limite) IS TRUE AS past_limit,
           (elapsed > horas_uteis_meta) IS TRUE AS past_target
    FROM ${timed_passages}
)
GROUP BY fase_id, ano, codigo
