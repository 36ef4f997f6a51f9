SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio,
    units AS cantidad_estandar, run_no
FROM (
    SELECT *, 1 AS run_no FROM loaded
    UNION ALL
    SELECT *, 3 FROM resent WHERE fecha_proceso BETWEEN 20250215 AND 20250331
)
QUALIFY run_no = max(run_no) OVER (PARTITION BY fecha_proceso)
