SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio, cantidad, unidad,
    units AS cantidad_estandar, revision
FROM (
    SELECT * FROM loaded ANTI JOIN resent USING (transporte)
    UNION ALL
    SELECT * FROM resent
    WHERE transporte IS NOT NULL
    QUALIFY revision = max(revision) OVER (PARTITION BY transporte)
)
