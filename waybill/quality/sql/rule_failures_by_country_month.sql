SELECT pais, CASE WHEN fecha IS NOT NULL THEN month_key END AS month_key,
    count(*) AS row_count,
    count(*) FILTER (NOT is_complete) AS missing_rows,
    count(*) FILTER (cantidad IS NULL OR cantidad <= 0) AS bad_cantidad,
    count(*) FILTER (precio IS NULL OR precio < 0) AS bad_precio,
    count(*) FILTER (unidad NOT IN ('CS', 'ST')) AS bad_unidad,
    count(*) FILTER (tipo_entrega NOT IN ('ZPRE', 'ZVE1', 'Z04', 'Z05')) AS bad_tipo_entrega,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    rejected_rows / row_count AS rejected_share
FROM cleaned
GROUP BY 1, 2
