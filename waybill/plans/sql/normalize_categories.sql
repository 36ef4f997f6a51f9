SELECT upper(trim(pais, ' ')) AS pais, fecha_proceso, transporte, ruta,
    upper(trim(tipo_entrega, ' ')) AS tipo_entrega, material, precio, cantidad,
    upper(trim(unidad, ' ')) AS unidad
FROM entregas
