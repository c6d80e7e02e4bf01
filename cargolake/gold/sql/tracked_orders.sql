-- Orders with a line of a known item.
SELECT *
FROM ${described_orders}
JOIN (
    SELECT ss, sum(valor_total) AS goods
    FROM pedido_item
    WHERE item_id IN (SELECT id FROM item)
    GROUP BY ss
) USING (ss)
