WITH main AS (
    SELECT transporte, material AS main_material
    FROM measured
    GROUP BY transporte, material
    QUALIFY row_number() OVER (PARTITION BY transporte ORDER BY sum(units) DESC, material) = 1
)
SELECT transporte, min(fecha_proceso) AS first_fecha, count(*) AS line_count,
    count(DISTINCT material) AS materials, count(DISTINCT ruta) AS routes,
    sum(routine) AS routine_units, sum(bonus) AS bonus_units, main_material
FROM measured JOIN main USING (transporte)
GROUP BY transporte, main_material
