WITH orders AS (
    SELECT ss, fase_id, m.codigo AS travels, coalesce(list_count(minutas), 0) AS manifests
    FROM pedido
    LEFT JOIN cadastro m ON m.tabela = 'modalidade' AND m.id = modalidade_id
)
SELECT 'finished_without_delivery' AS check_name, count(*) AS violations
FROM orders ANTI JOIN entrega USING (ss)
WHERE fase_id IN (SELECT id FROM cadastro WHERE tabela = 'fase' AND codigo = 'EC')
UNION ALL
SELECT 'delivery_without_note', count(*)
FROM entrega
WHERE ss NOT IN (SELECT ss FROM pedido WHERE list_count(notas) > 0)
UNION ALL
SELECT 'shipped_without_manifest', count(*)
FROM orders SEMI JOIN entrega USING (ss)
WHERE travels <> 'RETIRA' AND manifests = 0
UNION ALL
SELECT 'pickup_on_manifest', coalesce(sum(manifests), 0)::BIGINT
FROM orders
WHERE travels = 'RETIRA'
