WITH runs AS (
    SELECT fecha_proceso, 0 AS run_no FROM loaded
    UNION ALL SELECT fecha_proceso, 1 FROM resent WHERE fecha_proceso <= 20250210
    UNION ALL SELECT fecha_proceso, 2 FROM resent WHERE fecha_proceso BETWEEN 20250201 AND 20250228
    UNION ALL SELECT fecha_proceso, 3 FROM resent WHERE fecha_proceso BETWEEN 20250215 AND 20250331
),
written AS (SELECT fecha_proceso, run_no, count(*) AS row_count FROM runs GROUP BY ALL)
SELECT fecha_proceso,
    CASE WHEN bool_or(run_no = 1) THEN coalesce(max(row_count) FILTER (run_no = 0), 0) ELSE 0 END
        AS freed_rows,
    max(run_no) FILTER (run_no != 2) AS middle_run,
    coalesce(arg_max(row_count, run_no) FILTER (run_no != 2), 0) AS middle_rows,
    max(run_no) FILTER (run_no < 2) AS final_run,
    coalesce(arg_max(row_count, run_no) FILTER (run_no < 2), 0) AS final_rows
FROM written
GROUP BY fecha_proceso
