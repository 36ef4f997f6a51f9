-- The delivery lines at each stage of a default load, for the statements of all packages.
WITH feeds AS (
    SELECT false AS is_resend, *, 0 AS revision FROM entregas
    UNION ALL BY NAME
    SELECT true AS is_resend, * FROM reenvios
),
cleaned_feeds AS (
    SELECT * REPLACE (
        upper(trim(pais, ' ')) AS pais,
        upper(trim(tipo_entrega, ' ')) AS tipo_entrega,
        upper(trim(unidad, ' ')) AS unidad,
        trim(material, ' ') AS material,
        TRY_CAST(precio AS DOUBLE) AS precio,
        TRY_CAST(cantidad AS DOUBLE) AS cantidad
    ), feeds.pais = '' OR feeds.material = '' AS has_empty_text
    FROM feeds
),
judged_feeds AS (
    SELECT *,
        fecha_proceso IS NOT NULL AND pais IS NOT NULL AND material IS NOT NULL
            AND tipo_entrega IS NOT NULL AND unidad IS NOT NULL AS is_complete,
        coalesce(cantidad > 0 AND precio >= 0, false) AS in_bounds,
        coalesce(tipo_entrega IN ('ZPRE', 'ZVE1'), false) AS is_routine,
        coalesce(tipo_entrega IN ('Z04', 'Z05'), false) AS is_bonus,
        coalesce(unidad IN ('CS', 'ST'), false) AND (is_routine OR is_bonus) AS in_domains,
        is_complete AND in_bounds AND in_domains AS is_valid,
        coalesce(fecha_proceso BETWEEN 20250101 AND 20250630, false) AS in_period,
        cantidad * CASE unidad WHEN 'CS' THEN 20 WHEN 'ST' THEN 1 END AS units,
        CASE WHEN is_routine THEN units ELSE 0 END AS routine,
        CASE WHEN is_bonus THEN units ELSE 0 END AS bonus,
        CASE WHEN fecha_proceso BETWEEN 10000000 AND 99999999
            THEN try_strptime(fecha_proceso::VARCHAR, '%Y%m%d')::DATE END AS fecha,
        (fecha_proceso // 100)::INTEGER AS month_key
    FROM cleaned_feeds
),
cleaned AS (SELECT * FROM judged_feeds WHERE NOT is_resend),
loaded AS (SELECT * FROM cleaned WHERE is_valid AND in_period),
measured AS (SELECT * FROM loaded WHERE isfinite(cantidad) AND isfinite(precio)),
resent AS (SELECT * FROM judged_feeds WHERE is_resend AND is_valid AND in_period),
processed_feeds AS (
    SELECT is_resend, has_empty_text,
        pais, fecha_proceso, transporte, ruta, material, tipo_entrega, precio,
        cantidad AS cantidad_origen, unidad AS unidad_origen,
        units AS cantidad_estandar, 'ST' AS unidad_estandar,
        routine AS cantidad_rutina, bonus AS cantidad_bonificacion,
        units AS cantidad_total_estandar,
        CASE WHEN is_routine THEN precio ELSE 0 END AS valor_rutina,
        CASE WHEN is_bonus THEN precio ELSE 0 END AS valor_bonificacion
    FROM judged_feeds
    WHERE is_valid AND in_period
),
processed AS (
    SELECT * EXCLUDE (is_resend, has_empty_text) FROM processed_feeds WHERE NOT is_resend
),
processed_resends AS (
    SELECT * EXCLUDE (is_resend, has_empty_text) FROM processed_feeds WHERE is_resend
),
-- Read from CSV, an empty field is null, which the gate rejects.
processed_from_csv AS (
    SELECT * EXCLUDE (is_resend, has_empty_text)
    FROM processed_feeds
    WHERE NOT is_resend AND NOT has_empty_text
)
