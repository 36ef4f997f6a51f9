WITH march AS (SELECT * FROM resent WHERE fecha_proceso > 20250228 AND fecha_proceso <= 20250331)
SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio,
    units AS cantidad_estandar, is_resend AS is_resent
FROM (
    SELECT * FROM march
    UNION ALL
    SELECT * FROM loaded ANTI JOIN march USING (fecha_proceso)
)
