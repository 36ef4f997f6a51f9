WITH runs AS (
    SELECT ejecucion_id, solicitado_en, nullif(pais, '') AS country,
        coalesce(nullif(fecha_inicio, ''), '2025-01-01') AS first_day,
        coalesce(nullif(fecha_fin, ''), '2025-06-30') AS last_day
    FROM ejecuciones
    WHERE TRY_CAST(first_day AS DATE)::VARCHAR = first_day
        AND TRY_CAST(last_day AS DATE)::VARCHAR = last_day
)
SELECT fecha_proceso, pais, ejecucion_id, count(*) AS row_count
FROM runs
JOIN cleaned ON fecha_proceso BETWEEN TRY_CAST(replace(first_day, '-', '') AS INTEGER)
    AND TRY_CAST(replace(last_day, '-', '') AS INTEGER)
WHERE is_valid AND pais = coalesce(country, pais)
    AND (recibido_en IS NULL OR recibido_en <= solicitado_en)
GROUP BY fecha_proceso, pais, ejecucion_id, solicitado_en
QUALIFY rank() OVER (PARTITION BY fecha_proceso ORDER BY solicitado_en DESC, ejecucion_id DESC) = 1
