WITH daily AS (
    SELECT pais, material, fecha, sum(units) AS units
    FROM measured
    WHERE is_routine AND fecha IS NOT NULL
    GROUP BY ALL
)
SELECT pais, material, today.fecha, today.units,
    sum(earlier.units) FILTER (today.fecha - earlier.fecha < 7) AS units_7d,
    sum(earlier.units) FILTER (today.fecha - earlier.fecha < 28) AS units_28d,
    sum(earlier.units) AS units_ytd
FROM daily today JOIN daily earlier USING (pais, material)
WHERE earlier.fecha <= today.fecha
GROUP BY ALL
