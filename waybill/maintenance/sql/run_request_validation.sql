WITH merged AS (
    SELECT ejecucion_id,
        request.entorno <> '' AND env.entorno IS NULL AS unknown,
        coalesce(nullif(request.fecha_inicio, ''), env.fecha_inicio, '2025-01-01') AS first_day,
        coalesce(nullif(request.fecha_fin, ''), env.fecha_fin, '2025-06-30') AS last_day,
        nullif(coalesce(nullif(request.pais, ''), env.pais), '') AS country
    FROM ejecuciones request LEFT JOIN entornos env ON nullif(request.entorno, '') = env.entorno
),
resolved AS (
    SELECT ejecucion_id,
        CASE
            WHEN unknown THEN 'unknown_environment'
            WHEN TRY_CAST(first_day AS DATE)::VARCHAR IS DISTINCT FROM first_day THEN 'bad_start'
            WHEN TRY_CAST(last_day AS DATE)::VARCHAR IS DISTINCT FROM last_day THEN 'bad_end'
            WHEN first_day > last_day THEN 'reversed'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN replace(first_day, '-', '')::INTEGER END AS start_key,
        CASE WHEN status = 'ok' THEN replace(last_day, '-', '')::INTEGER END AS end_key,
        CASE WHEN status = 'ok' THEN country END AS pais
    FROM merged
)
SELECT *, CASE WHEN status = 'ok' THEN (
    SELECT count(*) FROM cleaned
    WHERE fecha_proceso BETWEEN start_key AND end_key
        AND (resolved.pais IS NULL OR cleaned.pais = resolved.pais)
) END AS rows_in_scope
FROM resolved
