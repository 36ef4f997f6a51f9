SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio,
    cantidad AS cantidad_origen, unidad AS unidad_origen,
    units AS cantidad_estandar, 'ST' AS unidad_estandar
FROM cleaned
