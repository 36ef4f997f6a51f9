SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio,
    units AS cantidad_estandar,
    CASE
        WHEN pais = 'EC' AND fecha_proceso BETWEEN 20250201 AND 20250228 THEN 2
        WHEN pais = 'GT' AND fecha_proceso BETWEEN 20250215 AND 20250331 THEN 3
        ELSE 1
    END AS run_no
FROM (SELECT * FROM loaded UNION ALL SELECT * FROM resent)
WHERE is_resend = (run_no > 1)
