WITH sold AS (
    SELECT pais, month_key, material, sum(units) AS units
    FROM measured
    WHERE is_routine
    GROUP BY ALL
)
SELECT pais, month_key,
    (row_number() OVER (market ORDER BY units DESC, material))::INTEGER AS rank_no,
    material, units, units / sum(units) OVER market AS share
FROM sold
WINDOW market AS (PARTITION BY pais, month_key)
QUALIFY rank_no <= 10
