WITH rerun AS (SELECT * FROM resent WHERE fecha_proceso BETWEEN 20250215 AND 20250331),
changed AS (
    SELECT fecha_proceso FROM rerun
    UNION
    SELECT fecha_proceso FROM resent
    WHERE fecha_proceso BETWEEN 20250201 AND 20250228 AND pais = 'EC'
),
in_force AS (
    SELECT * FROM rerun
    UNION ALL
    SELECT * FROM loaded ANTI JOIN rerun USING (fecha_proceso)
)
SELECT pais, fecha_proceso, count(*) AS line_count, count(DISTINCT transporte) AS transports,
    sum(routine) AS routine_units, sum(bonus) AS bonus_units,
    coalesce(sum(precio) FILTER (is_routine), 0) AS routine_value,
    coalesce(sum(precio) FILTER (is_bonus), 0) AS bonus_value,
    fecha_proceso IN (FROM changed) AS is_recomputed
FROM in_force
WHERE isfinite(cantidad) AND isfinite(precio)
GROUP BY pais, fecha_proceso
