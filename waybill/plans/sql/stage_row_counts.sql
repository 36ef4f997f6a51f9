WITH stages(step_no, stage, rows_out) AS (
    SELECT 1, 'headers', count(*) FROM entregas
    UNION ALL SELECT 2, 'normalize_text', count(*) FROM cleaned
    UNION ALL SELECT 3, 'required_values', count(*) FROM cleaned WHERE is_complete
    UNION ALL SELECT 4, 'numeric_bounds', count(*) FROM cleaned WHERE is_complete AND in_bounds
    UNION ALL SELECT 5, 'domains', count(*) FROM cleaned WHERE is_valid
    UNION ALL SELECT 6, 'scope', count(*) FROM loaded
    UNION ALL SELECT 7, 'units', count(*) FROM loaded
    UNION ALL SELECT 8, 'classes', count(*) FROM processed
)
SELECT step_no, stage, lag(rows_out, 1, rows_out) OVER (ORDER BY step_no) AS rows_in, rows_out
FROM stages
