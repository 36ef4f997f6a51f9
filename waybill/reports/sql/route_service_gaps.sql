WITH gaps AS (
    SELECT *, fecha - lag(fecha) OVER (PARTITION BY ruta ORDER BY fecha) AS gap
    FROM (SELECT DISTINCT ruta, fecha FROM loaded WHERE ruta IS NOT NULL AND fecha IS NOT NULL)
)
SELECT ruta, count(*) AS service_days, min(fecha) AS first_day, max(fecha) AS last_day,
    max(gap)::INTEGER AS max_gap_days, median(gap) AS median_gap_days,
    (DATE '2025-06-30' - max(fecha))::INTEGER AS idle_days
FROM gaps
GROUP BY ruta
