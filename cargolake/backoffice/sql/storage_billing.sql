SELECT m.*,
       greatest(
           valor_minimo_mensal::DOUBLE,
           (m3_medio * valor_m3 + valor_material_medio * aliquota_ad_valorem) * aging_factor
       ) AS charge
FROM (
    SELECT organizacao_id, date_trunc('month', dt_foto)::DATE AS competencia,
           sum(m3_ocupado)::DOUBLE / count(DISTINCT dt_foto) AS m3_medio,
           sum(valor_material)::DOUBLE / count(DISTINCT dt_foto) AS valor_material_medio,
           if(competencia < DATE '2024-08-01', 1, (
               SELECT 1 + 0.045 * coalesce(sum(valor), 0)
               FROM ${newest_parameters}
               WHERE starts_with(codigo, 'aging')
           ))::DOUBLE AS aging_factor
    FROM estoque_snapshot
    JOIN item ON item.id = item_id
    GROUP BY organizacao_id, competencia
) m
LEFT JOIN ${storage_tariffs} t
    ON t.organizacao_id = m.organizacao_id AND t.vigencia_inicio <= m.competencia
QUALIFY row_number() OVER (
    PARTITION BY m.organizacao_id, competencia ORDER BY vigencia_inicio DESC
) = 1
