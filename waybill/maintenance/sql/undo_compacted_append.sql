SELECT unnest(['curated', 'processed']) AS layer,
    pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio,
    units AS cantidad_estandar
FROM (
    SELECT * FROM loaded
    UNION ALL
    SELECT * FROM resent WHERE fecha_proceso BETWEEN 20250215 AND 20250331
)
