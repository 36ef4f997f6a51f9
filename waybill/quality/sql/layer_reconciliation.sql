SELECT fecha_proceso, count(*) AS raw_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    count(*) FILTER (is_valid AND NOT in_period) AS out_of_scope_rows,
    count(*) FILTER (is_valid AND in_period) AS curated_rows,
    curated_rows AS processed_rows,
    coalesce(sum(units) FILTER (is_valid AND in_period AND isfinite(units)), 0) AS curated_units,
    curated_units AS processed_units
FROM cleaned
GROUP BY fecha_proceso
