SELECT (3 - grouping(pais) - grouping(month_key) - grouping(delivery_class))::INTEGER AS level_no,
    pais, month_key, delivery_class, count(*) AS line_count, sum(units) AS units,
    CASE WHEN grouping(pais) = 0 THEN sum(precio) END AS total_value
FROM (
    SELECT *, CASE WHEN is_routine THEN 'routine' ELSE 'bonus' END AS delivery_class FROM measured
)
GROUP BY ROLLUP (pais, month_key, delivery_class)
HAVING count(*) > 0
