SELECT DISTINCT dense_rank() OVER (ORDER BY tipo_veiculo) AS sk_veiculo, tipo_veiculo
FROM (
    SELECT unnest(minutas).tipo_veiculo AS tipo_veiculo FROM pedido
    UNION ALL
    SELECT tipo_veiculo FROM agendamento
)
WHERE tipo_veiculo IS NOT NULL
