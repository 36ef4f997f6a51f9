WITH rerun AS (
    SELECT * FROM resent WHERE fecha_proceso BETWEEN 20250201 AND 20250228 AND pais = 'EC'
)
SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio,
    units AS cantidad_estandar, sum(sign)::BIGINT AS change
FROM (
    SELECT *, 1 AS sign FROM rerun
    UNION ALL
    SELECT *, -1 FROM loaded SEMI JOIN rerun USING (fecha_proceso)
)
GROUP BY ALL
HAVING change != 0
