WITH lines AS (
    SELECT *, coalesce(recibido_en < make_timestamptz(2025, month_key % 100 + 1, 6, 0, 0, 0, 'UTC'),
        false) AS in_time
    FROM (FROM loaded UNION ALL FROM resent) WHERE isfinite(cantidad) AND isfinite(precio)
),
names(view_name) AS (VALUES ('closed'), ('with_late'), ('final')),
counted AS (
    SELECT * FROM lines, names
    WHERE in_time OR view_name = 'final' OR (view_name = 'with_late' AND NOT is_resend)
    QUALIFY revision = max(revision) OVER (PARTITION BY view_name, pais, fecha_proceso)
)
SELECT pais, month_key, view_name, count(units) AS line_count,
    coalesce(sum(units), 0) AS units, coalesce(sum(precio), 0) AS total_value
FROM (SELECT DISTINCT pais, month_key, view_name FROM lines, names)
LEFT JOIN counted USING (pais, month_key, view_name)
GROUP BY ALL
