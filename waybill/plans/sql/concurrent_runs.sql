WITH second AS (
    SELECT *, 2 AS run_no FROM resent
    WHERE fecha_proceso BETWEEN 20250201 AND 20250228 AND pais = 'EC'
),
offered_third AS (
    SELECT *, 3 AS run_no FROM resent WHERE fecha_proceso BETWEEN 20250215 AND 20250331
),
third AS (
    SELECT * FROM offered_third
    WHERE NOT EXISTS (SELECT 1 FROM offered_third SEMI JOIN second USING (fecha_proceso))
),
offered_fourth AS (
    SELECT *, 4 AS run_no FROM resent WHERE fecha_proceso BETWEEN 20250301 AND 20250430
),
fourth_clashes AS (SELECT * FROM offered_fourth SEMI JOIN third USING (fecha_proceso)),
accepted AS (
    SELECT pais, fecha_proceso, transporte, ruta, tipo_entrega, material, precio,
        units AS cantidad_estandar, run_no
    FROM (
        SELECT *, 1 AS run_no FROM loaded
        UNION ALL SELECT * FROM second
        UNION ALL SELECT * FROM third
        UNION ALL SELECT * FROM offered_fourth WHERE NOT EXISTS (FROM fourth_clashes)
    )
)
SELECT 'curated' AS layer, * FROM accepted
WHERE run_no = CASE WHEN EXISTS (FROM fourth_clashes) THEN 3 ELSE 4 END
UNION ALL
SELECT 'processed', * FROM accepted
QUALIFY run_no = max(run_no) OVER (PARTITION BY fecha_proceso)
