SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio, cantidad, unidad,
    units AS cantidad_estandar,
    CASE
        WHEN recibido_en < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 1
        WHEN recibido_en < TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 2
        ELSE 3
    END AS load_no
FROM loaded
