SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio, cantidad, unidad,
    CASE
        WHEN fecha_proceso IS NULL THEN 'missing_fecha_proceso'
        WHEN pais IS NULL THEN 'missing_pais'
        WHEN material IS NULL THEN 'missing_material'
        WHEN tipo_entrega IS NULL THEN 'missing_tipo_entrega'
        WHEN unidad IS NULL THEN 'missing_unidad'
        WHEN NOT coalesce(TRY_CAST(cantidad AS DOUBLE) > 0, false) THEN 'bad_cantidad'
        WHEN NOT coalesce(TRY_CAST(precio AS DOUBLE) >= 0, false) THEN 'bad_precio'
        WHEN upper(trim(unidad, ' ')) NOT IN ('CS', 'ST') THEN 'bad_unidad'
        WHEN upper(trim(tipo_entrega, ' ')) NOT IN ('ZPRE', 'ZVE1', 'Z04', 'Z05')
            THEN 'bad_tipo_entrega'
    END AS reason
FROM entregas
WHERE reason IS NOT NULL
