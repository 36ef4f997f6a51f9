SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS output_format, *
FROM (
    SELECT fecha_proceso, count(*) AS curated_rows, count(*) AS processed_rows,
        count(*) FILTER (NOT isfinite(units)) AS non_finite_rows,
        coalesce(sum(routine) FILTER (isfinite(routine)), 0) AS routine_units,
        coalesce(sum(bonus) FILTER (isfinite(bonus)), 0) AS bonus_units
    FROM loaded
    GROUP BY fecha_proceso
)
