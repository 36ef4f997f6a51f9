SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, trim(material, ' ') AS material,
    precio, cantidad, unidad
FROM entregas
