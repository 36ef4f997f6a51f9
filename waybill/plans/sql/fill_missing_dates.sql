WITH first_quarter AS (SELECT * FROM processed WHERE fecha_proceso <= 20250331)
SELECT *, 1 AS run_no FROM first_quarter
UNION ALL
SELECT *, 2 FROM processed_resends ANTI JOIN first_quarter USING (fecha_proceso)
