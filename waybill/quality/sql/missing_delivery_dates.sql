WITH calendar AS (
    SELECT pais, DATE '2025-01-01' + unnest(range(181))::INTEGER AS fecha
    FROM (SELECT DISTINCT pais FROM loaded WHERE fecha IS NOT NULL)
),
missing AS (
    SELECT *, fecha - (row_number() OVER (PARTITION BY pais ORDER BY fecha))::INTEGER AS stretch
    FROM calendar ANTI JOIN loaded USING (pais, fecha)
)
SELECT pais, min(fecha) AS gap_start, max(fecha) AS gap_end, count(*)::INTEGER AS gap_days
FROM missing
GROUP BY pais, stretch
