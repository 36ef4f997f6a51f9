-- Without the load time.
SELECT pais, fecha_proceso, transporte, ruta, material, tipo_entrega, precio,
    units AS cantidad_estandar,
    routine AS cantidad_rutina,
    CASE WHEN tipo_entrega IN ('ZVE1', 'Z04') THEN units ELSE 0 END AS cantidad_bonificacion,
    cantidad_rutina + cantidad_bonificacion AS cantidad_total_estandar,
    CASE WHEN is_routine THEN precio ELSE 0 END AS valor_rutina,
    CASE WHEN tipo_entrega IN ('ZVE1', 'Z04') THEN precio ELSE 0 END AS valor_bonificacion,
    'main' AS etl_entorno
FROM loaded
WHERE tipo_entrega <> 'Z05'
