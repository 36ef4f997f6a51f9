WITH runs AS (
    SELECT 1 AS run_no, fecha_proceso FROM loaded
    UNION ALL
    SELECT 2, fecha_proceso FROM resent WHERE fecha_proceso BETWEEN 20250201 AND 20250228
    UNION ALL
    SELECT 3, fecha_proceso FROM resent WHERE fecha_proceso BETWEEN 20250215 AND 20250331
),
-- Rows stay while the run that replaced them is retained. Run 4 stands for none.
writes AS (
    SELECT 'curated' AS layer, count(*) AS row_count, run_no + 1 AS replaced_by
    FROM runs
    GROUP BY run_no
    UNION ALL
    SELECT 'processed', count(*),
        lead(run_no, 1, 4) OVER (PARTITION BY fecha_proceso ORDER BY run_no)
    FROM runs
    GROUP BY run_no, fecha_proceso
)
SELECT layer, retained_runs,
    coalesce(sum(row_count) FILTER (replaced_by > 3 - retained_runs), 0)::BIGINT AS kept_rows,
    sum(row_count)::BIGINT - kept_rows AS freed_rows
FROM writes, unnest([0, 1, 2, 3]) AS choices (retained_runs)
GROUP BY layer, retained_runs
