SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio, cantidad, unidad
FROM cleaned
WHERE is_routine OR is_bonus
