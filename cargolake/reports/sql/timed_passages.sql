SELECT fase_id, year(dt_entrada)::INT AS ano, codigo, horas_uteis_meta, horas_uteis_limite,
       (epoch_us(dt_saida) - epoch_us(dt_entrada)) / 3600e6 AS elapsed
FROM ${current_passages}
JOIN cadastro f ON f.tabela = 'fase' AND f.id = fase_id
WHERE year(dt_entrada) BETWEEN 2019 AND 2027 AND ss NOT IN (SELECT ss FROM ${early_phases})
