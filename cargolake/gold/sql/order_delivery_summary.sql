SELECT f.* EXCLUDE (ano), coalesce(list_count(notas), 0) AS note_count,
       list_sum([note.valor FOR note IN notas])::DECIMAL(24, 2) AS note_value, ano
FROM (
    SELECT ss, sk_data_solicitacao, sk_data_prazo_cliente, sk_data_entrega, sk_cliente,
           sk_geografia, sk_modalidade, transportador, sk_veiculo, sk_motivo_atraso, fl_entregue,
           fl_no_prazo, fl_ocorrencia, fl_reentrega, fl_devolucao, fl_timeline_inconsistente,
           dias_atraso, count(*) AS line_count, sum(quantidade)::BIGINT AS units,
           sum(valor_item)::DECIMAL(24, 2) AS goods_value, ano
    FROM ${ft_tracking}
    GROUP BY ALL
) f
JOIN pedido USING (ss)
