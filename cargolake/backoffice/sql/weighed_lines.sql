SELECT l.id, ss, quantidade, valor_total, quantidade::DECIMAL(20, 0) * peso_kg AS kg,
       quantidade * cm3::DECIMAL(26, 6) AS line_cm3
FROM pedido_item l
LEFT JOIN ${measured_items} i ON i.id = item_id
