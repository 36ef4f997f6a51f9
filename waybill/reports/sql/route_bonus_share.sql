WITH routes AS (
    SELECT pais, ruta, sum(routine) AS routine_units, sum(bonus) AS bonus_units,
        sum(bonus) / sum(units) AS bonus_share,
        sum(sum(bonus)) OVER country / sum(sum(units)) OVER country AS country_share
    FROM measured
    GROUP BY pais, ruta
    WINDOW country AS (PARTITION BY pais)
)
SELECT *, (rank() OVER (PARTITION BY pais ORDER BY bonus_share DESC))::INTEGER AS share_rank
FROM routes
WHERE ruta IS NOT NULL
