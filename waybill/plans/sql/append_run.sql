SELECT *, 1 AS run_no FROM processed WHERE fecha_proceso <= 20250331
UNION ALL
SELECT *, 2 FROM processed WHERE fecha_proceso >= 20250301
