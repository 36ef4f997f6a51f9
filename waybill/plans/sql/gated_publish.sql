SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio,
    units AS cantidad_estandar,
    CASE WHEN count(*) OVER day >= 10 AND avg((NOT is_valid)::INTEGER) OVER day > 0.25
        THEN 'held' ELSE 'published' END AS status,
    avg((NOT is_valid)::INTEGER) OVER day AS rejected_share
FROM cleaned
WHERE pais IS NOT NULL AND in_period
WINDOW day AS (PARTITION BY pais, fecha_proceso)
QUALIFY is_valid
