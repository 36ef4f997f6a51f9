WITH sold AS (
    SELECT pais, material, sum(units) AS units FROM measured WHERE is_routine GROUP BY ALL
),
summed AS (
    SELECT *, sum(units) OVER (PARTITION BY pais ORDER BY units DESC, material) AS so_far,
        sum(units) OVER (PARTITION BY pais) AS total
    FROM sold
)
SELECT pais, material, units, so_far / total AS cumulative_share,
    CASE
        WHEN (so_far - units) / total < 0.8 THEN 'A'
        WHEN (so_far - units) / total < 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM summed
