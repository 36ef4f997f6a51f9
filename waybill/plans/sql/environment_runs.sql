WITH merged AS (
    SELECT entorno,
        coalesce(fecha_inicio, '2025-01-01') AS first_day,
        coalesce(fecha_fin, '2025-06-30') AS last_day,
        nullif(pais, '') AS country,
        coalesce(conversion_cs_a_st, 20) AS factor,
        coalesce(entregas_rutina, ['ZPRE', 'ZVE1']) AS routine_types,
        coalesce(entregas_bonificacion, ['Z04', 'Z05']) AS bonus_types,
        coalesce(unidades_validas, ['CS', 'ST']) AS valid_units,
        coalesce(tipos_entrega_validos, ['ZPRE', 'ZVE1', 'Z04', 'Z05']) AS valid_types
    FROM entornos
),
usable AS (
    SELECT * FROM merged
    WHERE TRY_CAST(first_day AS DATE)::VARCHAR = first_day
        AND TRY_CAST(last_day AS DATE)::VARCHAR = last_day
        AND first_day <= last_day
),
kept AS (
    SELECT entorno,
        cantidad * CASE unidad WHEN 'CS' THEN factor WHEN 'ST' THEN 1 END AS quantity,
        list_contains(routine_types, tipo_entrega) AS as_routine,
        list_contains(bonus_types, tipo_entrega) AS as_bonus
    FROM usable
    JOIN cleaned ON fecha_proceso BETWEEN TRY_CAST(replace(first_day, '-', '') AS INTEGER)
        AND TRY_CAST(replace(last_day, '-', '') AS INTEGER)
    WHERE is_complete AND in_bounds AND pais = coalesce(country, pais)
        AND list_contains(valid_units, unidad) AND list_contains(valid_types, tipo_entrega)
)
SELECT usable.entorno,
    count(kept.entorno) AS curated_rows,
    count(*) FILTER (as_routine OR as_bonus) AS processed_rows,
    count(*) FILTER ((as_routine OR as_bonus) AND quantity IS NULL) AS unconverted_rows,
    coalesce(sum(quantity) FILTER (as_routine AND isfinite(quantity)), 0) AS routine_units,
    coalesce(sum(quantity) FILTER (as_bonus AND isfinite(quantity)), 0) AS bonus_units
FROM usable LEFT JOIN kept ON usable.entorno = kept.entorno
GROUP BY usable.entorno
