WITH delays AS (
    SELECT pais, fecha, make_timestamp(epoch_us(recibido_en))::DATE - fecha AS delay
    FROM loaded
    WHERE fecha IS NOT NULL
),
late_days AS (
    SELECT *, fecha - (row_number() OVER (PARTITION BY pais ORDER BY fecha))::INTEGER AS stretch
    FROM (SELECT DISTINCT pais, fecha FROM delays WHERE delay > 3)
)
SELECT pais, min(fecha) AS fecha_inicio, max(fecha) AS fecha_fin,
    count(*) FILTER (delay > 3) AS late_rows, max(delay)::INTEGER AS max_delay_days,
    count(*) AS rerun_rows
FROM delays JOIN late_days USING (pais, fecha)
GROUP BY pais, stretch
