SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material,
    TRY_CAST(precio AS DOUBLE) AS precio, TRY_CAST(cantidad AS DOUBLE) AS cantidad, unidad
FROM entregas
