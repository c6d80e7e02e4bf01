SELECT name
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM item) ON COLUMNS(*) INTO NAME name VALUE filled)
WHERE filled = 0 AND EXISTS (FROM item)
