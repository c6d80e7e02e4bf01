SELECT codigo, valor
FROM cadastro
WHERE tabela = 'parametro'
QUALIFY row_number() OVER (
    PARTITION BY codigo ORDER BY vigencia_inicio DESC NULLS LAST, id DESC
) = 1
