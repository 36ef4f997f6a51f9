SELECT pais, fecha_proceso, transporte, ruta, material, tipo_entrega, precio,
    cantidad_origen, unidad_origen, cantidad_estandar, unidad_estandar
FROM processed
