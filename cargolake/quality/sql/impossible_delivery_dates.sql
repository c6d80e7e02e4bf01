SELECT dt_entrega::DATE AS delivery_day, count(*) AS deliveries,
       100 * count(*) / (SELECT count(dt_entrega) FROM entrega) AS pct
FROM entrega
WHERE year(dt_entrega) NOT BETWEEN 2019 AND 2027
GROUP BY delivery_day
