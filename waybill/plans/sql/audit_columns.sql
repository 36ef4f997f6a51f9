-- Without the load time.
SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio, cantidad, unidad,
    'develop' AS etl_entorno
FROM cleaned
