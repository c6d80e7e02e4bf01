WITH weighed AS (
    SELECT ss, organizacao_id, uf, travels, modal, dt_solicitacao::DATE AS requested,
           round(
               greatest(
                   coalesce(sum(kg), 0)::DECIMAL(36, 10),
                   coalesce(sum(line_cm3), 0)::DECIMAL(30, 6) * 0.0003
               ), 3
           )::DECIMAL(24, 3) AS peso_taxado
    FROM ${classed_orders}
    LEFT JOIN ${weighed_lines} USING (ss)
    GROUP BY ALL
), tariffs AS (
    SELECT id AS client, unnest(tarifas_frete) AS t, generate_subscripts(tarifas_frete, 1) AS place
    FROM organizacao
), priced AS (
    SELECT w.*, coalesce(t.preco_teorico, 1.5)::DECIMAL(12, 2) AS preco_kg
    FROM weighed w
    LEFT JOIN tariffs
        ON client = organizacao_id AND t.modal = w.modal AND t.uf = w.uf
       AND t.vigencia_inicio <= requested
       AND (peso_taxado < t.faixa_peso_min OR peso_taxado >= t.faixa_peso_max) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY ss ORDER BY t.vigencia_inicio DESC, place DESC) = 1
)
SELECT ss, modal, peso_taxado, preco_kg,
       if(travels = 'RETIRA', 0.01, greatest(round(peso_taxado * preco_kg, 2), 18))::DECIMAL(28, 2)
           AS frete,
       round(frete * if(uf = 'XA', 0.12, 0.07), 2)::DECIMAL(28, 2) AS icms
FROM priced
