SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio,
    cantidad AS cantidad_origen, unidad AS unidad_origen,
    units AS cantidad_estandar, 'ST' AS unidad_estandar,
    routine AS cantidad_rutina, bonus AS cantidad_bonificacion,
    CASE WHEN routine > 0 THEN precio ELSE 0 END AS valor_rutina,
    CASE WHEN bonus > 0 THEN precio ELSE 0 END AS valor_bonificacion
FROM cleaned
