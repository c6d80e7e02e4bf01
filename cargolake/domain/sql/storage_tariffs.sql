-- One row per client and start day: the entry listed last for that day.
SELECT id AS organizacao_id, tariff.*
FROM (
    SELECT id, unnest(tarifas_armazenagem) AS tariff,
           generate_subscripts(tarifas_armazenagem, 1) AS place
    FROM organizacao
)
WHERE tariff.vigencia_inicio IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY id, tariff.vigencia_inicio)
