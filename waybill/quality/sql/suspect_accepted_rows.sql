SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio, cantidad, unidad,
    fecha IS NULL AS impossible_date,
    NOT regexp_full_match(pais, '[A-Z][A-Z]') AS odd_country,
    material = '' AS blank_material,
    NOT (isfinite(cantidad) AND isfinite(precio)) AS non_finite,
    is_routine AND precio = 0 AS free_routine
FROM loaded
WHERE impossible_date OR odd_country OR blank_material OR non_finite OR free_routine
