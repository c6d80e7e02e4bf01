SELECT p.*, m.codigo AS travels,
       if(m.codigo IN ('RODO_LOT', 'AEREO'), m.codigo, 'RODO_FRAC') AS modal
FROM pedido p
LEFT JOIN cadastro m ON m.tabela = 'modalidade' AND m.id = p.modalidade_id
