-- Items with their exact volume in cubic centimetres.
SELECT *, altura_cm::DECIMAL(20, 2) * largura_cm * comprimento_cm AS cm3
FROM item
