SELECT id, tipo, valor,
       if(invalid, NULL, l.competencia) AS competencia,
       if(invalid, NULL, l.dt_lancamento) AS dt_lancamento,
       l.competencia AS competencia_original,
       l.dt_lancamento AS dt_lancamento_original,
       tipo = 'FRETE' AND valor <= 0.05 AS fl_frete_simbolico,
       invalid AS fl_competencia_invalida
FROM (
    SELECT *, tipo = 'CUSTO' AND year(competencia) NOT BETWEEN 2019 AND 2027 AS invalid
    FROM lancamento
) l
