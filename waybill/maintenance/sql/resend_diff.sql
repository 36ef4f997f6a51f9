SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio, cantidad, unidad,
    count(*) FILTER (NOT is_resend) AS old_count, count(*) FILTER (is_resend) AS new_count
FROM (
    SELECT * FROM loaded SEMI JOIN resent USING (pais, fecha_proceso)
    UNION ALL
    SELECT * FROM resent QUALIFY revision = max(revision) OVER (PARTITION BY pais, fecha_proceso)
)
GROUP BY ALL
HAVING old_count <> new_count
