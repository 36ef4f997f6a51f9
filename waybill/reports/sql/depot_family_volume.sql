SELECT centro, familia, month_key, count(*) AS line_count,
    sum(routine) AS routine_units, sum(bonus) AS bonus_units
FROM measured
ASOF LEFT JOIN rutas ON measured.ruta = rutas.ruta AND fecha >= vigente_desde
LEFT JOIN materiales USING (material)
WHERE fecha IS NOT NULL
GROUP BY ALL
