SELECT year(promise)::INT AS ano, count(*) AS promised, count(arrival) AS delivered,
       count(*) FILTER (arrival <= promise) AS on_time, avg((arrival <= promise)::INT) AS otif
FROM ${tracked_orders}
WHERE year(promise) BETWEEN 2019 AND 2027
GROUP BY ano
