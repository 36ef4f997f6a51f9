WITH rerun AS (
    SELECT * FROM processed_resends
    WHERE pais = 'EC' AND fecha_proceso BETWEEN 20250201 AND 20250228
)
SELECT *, 1 AS run_no FROM processed ANTI JOIN rerun USING (fecha_proceso, pais)
UNION ALL
SELECT *, 2 FROM rerun
