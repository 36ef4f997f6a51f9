SELECT kind, code, count(*) AS row_count,
    min(fecha_proceso) AS first_fecha, max(fecha_proceso) AS last_fecha
FROM (
    SELECT 'material' AS kind, material AS code, fecha_proceso
    FROM loaded ANTI JOIN materiales USING (material)
    UNION ALL
    SELECT 'ruta', ruta::VARCHAR, fecha_proceso
    FROM loaded ANTI JOIN rutas USING (ruta)
    WHERE ruta IS NOT NULL
)
GROUP BY kind, code
