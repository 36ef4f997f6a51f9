WITH texts AS (
    SELECT COLUMNS(* EXCLUDE (observacion, recibido_en))::VARCHAR FROM entregas
),
cells AS (
    SELECT * FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
tops AS (
    SELECT column_name, cell AS top_value, count(*) AS top_count
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, cell) = 1
)
SELECT column_name, count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length,
    any_value(top_value) AS top_value,
    any_value(top_count) AS top_count
FROM cells LEFT JOIN tops USING (column_name)
GROUP BY column_name
