SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio, cantidad, unidad,
    count(*) AS copies, min(recibido_en) AS first_received, max(recibido_en) AS last_received
FROM loaded
GROUP BY ALL
