SELECT ss, prazo_inicial_cliente,
       CASE WHEN year(e.dt_entrega) BETWEEN 2019 AND 2027 THEN e.dt_entrega END AS dt_entrega,
       e.dt_entrega AS dt_entrega_original,
       coalesce(year(e.dt_entrega) NOT BETWEEN 2019 AND 2027, false) AS fl_data_entrega_invalida
FROM entrega e
